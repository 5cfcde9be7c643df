"""Shards, mixing and quality rules on small rows with known answers."""

import collections
import random
import re

import pytest

from lakeloom.llm import mixing, quality, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string"


def test_shards_have_near_equal_bytes(spark):
    rows = [(i, "x" * (i * 37 % 900), ["en", "de", None][i % 3], f"s{i % 5}") for i in range(4000)]
    rows += [(9000 + i, "copy of one text " * 20, "en", "s0") for i in range(2000)]
    got = sharding.shard_documents(spark.createDataFrame(rows, DOCS), 16).collect()
    assert len(got) == len(rows)
    size, slots = collections.Counter(), collections.defaultdict(list)
    for r in got:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    mean = sum(size.values()) / 16
    assert set(size) == set(range(16)) and all(abs(s - mean) < 0.03 * mean for s in size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)], [(1, "a", "en", "s")] * 3])
def test_shards_of_odd_tables(spark, rows):
    got = sharding.shard_documents(spark.createDataFrame(rows, DOCS), 16).collect()
    assert len(got) == len(rows) and all(0 <= r.shard < 16 for r in got)


def water_fill(sizes, weights, epochs):
    """Targets by repeated redistribution, as the definition says."""
    target, left, open_ = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), {s for s in sizes if sizes[s]}
    while left > 1e-9 and open_:
        total = sum(weights[s] for s in open_)
        share = {s: left * weights[s] / total for s in open_}
        left = 0.0
        for s, more in share.items():
            target[s] += more
            if target[s] >= epochs * sizes[s]:
                left += target[s] - epochs * sizes[s]
                target[s] = epochs * sizes[s]
                open_.discard(s)
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 100, "c": 1000}, {"a": 1, "b": 1, "c": 5000, "d": 40, None: 7}, {"a": 5}, {"a": 0, "b": 50}, {"b": 300, "é": 200, "Z": 100},
])
def test_targets_equal_repeated_redistribution(spark, sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.fill_targets(mixing.rotating_weights(table)).collect()}
    want = water_fill(sizes, weights, 3)
    assert got == {s: pytest.approx(want[s], abs=1e-6) for s in sizes}


def test_mixture_comes_near_its_targets_and_repeats(spark):
    rows = [(i, "w " * (1 + i % 40), "en", ["big", "big", "big", "mid", None][i % 5]) for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCS)
    counted = mixing.repetitions(docs, mixing.mixing_plan(docs)).collect()
    taken, target = collections.Counter(), {}
    for r in counted:
        taken[r.source] += len(WORD.findall(r.text)) * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert all(abs(taken[s] - target[s]) <= 20 for s in target)
    again = mixing.repetitions(docs.repartition(7), mixing.mixing_plan(docs.repartition(3)))
    assert {r.doc_id: r.copies for r in again.collect()} == {r.doc_id: r.copies for r in counted}
    assert mixing.mixed(docs).count() == sum(r.copies for r in counted)


def test_mixture_of_odd_tables(spark):
    assert mixing.mixed(spark.createDataFrame([], DOCS)).count() == 0
    silent = spark.createDataFrame([(1, None, None, None), (2, " ", None, "a")], DOCS)
    assert mixing.mixed(silent).columns == ["doc_id", "text", "lang", "source"]


def counts(text):
    """The counts by their definitions."""
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    places = collections.defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i : i + 8])].append(i)
    covered = {i + k for starts in places.values() if len(starts) > 1 for i in starts for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_counts(spark):
    passage = "one two three four five six seven eight nine"
    texts = [None, "", " \n\t", "a b c", "a " * 8, "a " * 9, "a " * 30, f"{passage} x {passage} y {passage}", f"{passage}\n{passage}\n\n \nend", "# * $ % & | < > ü😀", "\x0b a\x0c b\xa0c"]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    for r in quality.judge(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(texts[r.doc_id]), texts[r.doc_id]
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert r.kept == (not r.base_failed)


def test_outliers_go_and_clean_texts_stay(spark):
    # Made-up prose without repeated passages, and the same prose with symbols after every word.
    words = ["lorem ipsum dolor sit amet consectetur elit sed"[i % 40 : i % 40 + 3 + i % 5].replace(" ", "e") for i in range(200)]
    prose = lambda i: " ".join(random.Random(i).choices(words, k=30 + i % 300))
    rows = [(i, prose(i), "en", "web") for i in range(600)]
    rows += [(1000 + i, prose(i).replace(" ", "%%% "), "en", "web") for i in range(60)]
    kept = {r.doc_id: r.kept for r in quality.judge(spark.createDataFrame(rows, DOCS)).where("not base_failed").collect()}
    assert all(k for i, k in kept.items() if i < 1000)
    assert not any(k for i, k in kept.items() if i >= 1000)


def test_small_groups_are_tested_too(spark):
    # Made-up prose of random letters, and the same prose with symbols after every word.
    letters = "abcdefghijklmnop"
    prose = lambda i: " ".join("".join(random.Random(i * 1000 + k).choices(letters, k=3 + k % 5)) for k in range(60 + i % 90))
    clean = [(i, prose(i), "en", "web") for i in range(120)]
    odd = [(1000 + i, prose(i).replace(" ", "%%% "), "en", ["web", "tiny", None][i % 3]) for i in range(9)]
    more = [(2000 + i, prose(i), "en", "books") for i in range(210)]
    for rows in (clean + odd, clean + odd + more):
        kept = {r.doc_id: r.kept for r in quality.judge(spark.createDataFrame(rows, DOCS)).collect()}
        assert all(kept[i] == (not 1000 <= i < 2000) for i in kept)


#: Columns named like those that the rules and the mixture work with.
CLASHING = ("key", "N_words", "group", "kept", "distance", "weight", "target", "copies", "size", "_0", "language")


@pytest.mark.parametrize("rows", [[], [(1, "some words here", "en", "s")] * 3 + [(2, None, None, None)]])
def test_columns_with_clashing_names(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    for name in CLASHING:
        docs = docs.selectExpr("*", f"concat('mine ', doc_id) AS `{name}`")
    judged = quality.judge(docs)
    assert len({c.lower() for c in judged.columns}) == len(judged.columns) and judged.schema["n_words"].dataType.typeName() == "long"
    assert sorted((r.doc_id, r.key, r.weight, r.n_words) for r in judged.collect()) == sorted((r[0], f"mine {r[0]}", f"mine {r[0]}", len((r[1] or "").split())) for r in rows)
    mixture = mixing.mixed(docs)
    assert mixture.columns == docs.columns
    # A source without a word has nothing to be taken.
    assert {tuple(r) for r in mixture.collect()} == {tuple(r) for r in docs.where("text is not null").collect()}
