"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

from lakeloom.llm import spelling


def one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def variants(texts):
    found = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    n = {word: count for word, count in found.items() if count >= 5 and len(word) >= 6}
    near = {word: [other for other in n if one_edit_apart(word, other)] for word in n}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-n[other], other), default=None)
        if best and n[best] >= 5 * n[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return {word: (form.get(word), root(word), n[word], len(near[word]), n.get(form.get(word))) for word in n}


def test_variants_equal_comparison_of_all_words(spark):
    rng = random.Random(5)
    words = ["letter", "lettre", "Straße", "banana", "ababab", "ÉCOLES", "naïveté", "aaaaaa", "aaaaaaa", "occurrence", "short"]
    texts = [None, "", "12 !", "letter" * 300]
    for step, times in ((0, 640), (1, 40), (2, 7)):  # made-up misspellings, and rarer ones of these
        for word in words:
            for variant in range(4 if step else 1):
                letters = list(word)
                for _ in range(step):
                    at = rng.randrange(len(letters))
                    letters[at : at + rng.randrange(2)] = rng.choice(["", "e", "x", "é"])
                texts.append(" ".join(["".join(letters)] * times))
    table = spark.createDataFrame([(text, "x") for text in texts], "text string, word string")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(table).collect()}
    want = variants(texts)
    assert found == want and len(want) > 60 and any(root != form for form, root, *_ in want.values() if form)
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_words_one_edit_apart_share_a_signature(spark):
    rng, pairs = random.Random(7), []
    for _ in range(3000):
        word = "".join(rng.choices("abcé", k=rng.randrange(6, 12)))
        at = rng.randrange(len(word) + 1)
        other = word[:at] + rng.choice(["", "a", "z"]) + word[at + rng.randrange(2) :]
        if len(other) >= 6 and one_edit_apart(word, other):
            pairs.append((word, other))
    table = spark.createDataFrame(pairs, "a string, b string")
    apart = "not arrays_overlap(one, two)"
    assert len(pairs) > 1000 and table.select(spelling.signatures(table.a).alias("one"), spelling.signatures(table.b).alias("two")).where(apart).count() == 0
