"""Packed sequences: what lies in them, and how full they are."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from lakeloom.llm import packing
from lakeloom.llm.token_files import read_tokenizer


def best_fit_one_by_one(lengths, capacity):
    """Sequences that best fit needs, one piece after the other."""
    free = []
    for length in sorted(lengths, reverse=True):
        fits = [(size, i) for i, size in enumerate(free) if size >= length]
        if fits:
            free[min(fits)[1]] -= length
        else:
            free.append(capacity - length)
    return len(free)


@pytest.mark.parametrize("lengths", [[], [1], [100] * 7, [60] * 50 + [1] * 900, list(range(1, 101)) * 3, [random.Random(1).randrange(1, 101) for _ in range(700)]])
def test_rounds_equal_best_fit_one_by_one(lengths):
    counts = {length: lengths.count(length) for length in set(lengths)}
    used, ranks = defaultdict(list), defaultdict(int)
    for length, first_rank, many, first_sequence, each, offset in packing.best_fit(counts, 100):
        assert first_rank == ranks[length]
        ranks[length] += many
        for i in range(many):
            used[first_sequence + i // each].append((offset + i % each * length, length))
    assert ranks == counts and len(used) == best_fit_one_by_one(lengths, 100)
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100


def test_packed_documents(spark):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    texts = [None, "", "one word", "a " * 5000] + [" ".join(rng.choices(["some", "words", "of", "text.", "\n"], k=rng.randrange(400))) for _ in range(300)]
    rows = [(i, text, 0) for i, text in enumerate(texts)] + [(2, "one word", 0), (None, "no id", 0)]
    got = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(5), read_tokenizer(), 256).collect()
    tokenizer, want = Tokenizer.from_str(read_tokenizer()), []
    for doc_id, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        cuts = [0, *range((len(ids) - 1) % 256 + 1, len(ids) + 1, 256)]
        want += [(doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())) for piece, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False))]
    order = lambda row: (row[0] is None, row)
    assert sorted([(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got], key=order) == sorted(want, key=order)
    places = defaultdict(list)
    for r in got:
        places[r.sequence_id].append((r.offset, r.length))
    for found in places.values():
        ends = np.cumsum([0] + [length for _, length in sorted(found)])
        assert [offset for offset, _ in sorted(found)] == ends[:-1].tolist() and ends[-1] <= 256
    assert len(places) == best_fit_one_by_one([length for *_, length, _ in want], 256)


def test_no_documents(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), read_tokenizer()).count() == 0
