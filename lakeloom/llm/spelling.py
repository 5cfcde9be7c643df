"""Spelling variants: frequent words that differ from a much more frequent one by one letter.

A word is seen as the multiset of its letters, which is a binary vector with one place for
the first ``a``, one for the second, and so on.  One edit changes one or two of its places.
Letters are dealt into ``PARTS`` parts; whatever two places changed, all parts but two are the
same in both words.  So the words' *signatures*, one for each choice of parts to leave out, meet in
an equality join.  As an edit also leaves the word's beginning or its end alone, a
signature holds one of these too, which keeps anagrams and other strangers apart.
Words that meet are then compared letter by letter.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.context import stored

#: A word is a longest run of these characters.
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LETTERS, MIN_COUNT = 6, 5
#: A variant's form occurs at least this many times as often.
MIN_RATIO = 5
PARTS = 5


def lower_ascii(text: Column) -> Column:
    """``text`` with only A-Z lower-cased."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of all whole texts of ``docs`` (text) with ``n``, how often they occur."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    long_enough = runs.where(F.length("run") >= min_letters)
    return long_enough.groupBy(lower_ascii(F.col("run")).alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def signatures(word: Column, min_letters: int = MIN_LETTERS) -> Column:
    """Array of 64-bit signatures; words one edit apart have at least one in common."""
    letters = F.array_sort(F.split(word, ""))
    # The k-th copy of a letter is a place of its own.
    places = lambda sorted_letters: F.transform(sorted_letters, lambda c, i: F.struct(c.alias("c"), (i - F.array_position(sorted_letters, c)).alias("k")))
    part = lambda place: F.pmod(F.xxhash64(place["c"], place["k"]), F.lit(PARTS))

    def signed(vector: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda p: F.xxhash64(F.filter(vector, lambda place: part(place) == p)))

        def choices(hashed: Column) -> Column:
            half = min_letters // 2
            ends = (F.concat(F.lit("<"), F.left(word, F.lit(half))), F.concat(F.lit(">"), F.right(word, F.lit(half))))
            kept = list(combinations(range(PARTS), PARTS - 2))
            return F.array(*[F.xxhash64(F.lit(i), end, *[hashed[p] for p in choice]) for i, choice in enumerate(kept) for end in ends])

        return F.transform(F.array(parts), choices)[0]

    return F.transform(F.transform(F.array(letters), places), signed)[0]


def near_words(words: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """Pairs (word, n, near, near_n) of ``words`` (word, n) that one edit turns into each other, in both directions."""
    signed = stored(words.sparkSession, words.select("word", "n", F.explode(signatures(F.col("word"), min_letters)).alias("signature")), "spelling_signatures")
    other = signed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("signature").alias("_signature"))
    # The comparison is part of the join, so words that only share a signature never become rows.
    close = (F.abs(F.length("word") - F.length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1)
    pairs = signed.join(other, (F.col("signature") == F.col("_signature")) & (F.col("word") < F.col("near")) & close)
    once = pairs.select("word", "n", "near", "near_n").distinct()
    return once.unionByName(once.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def roots(forms: DataFrame) -> DataFrame:
    """Follow ``forms`` (word, form) to the last word of each chain: (word, root).

    Each step doubles how far a word sees.  Forms are ``MIN_RATIO`` times as frequent as what
    they stand for, so chains are short and a few steps end them all.
    """
    spark = forms.sparkSession
    seen = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = seen.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        further = seen.join(ahead, F.col("root") == F.col("_word"), "left")
        seen = stored(spark, further.select("word", F.coalesce("_root", "root").alias("root"), F.col("_root").isNotNull().alias("moved")), "spelling_roots")
        if seen.where("moved").isEmpty():
            return seen.select("word", "root")


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Frequent words of ``docs`` (text, ...) and the word each is probably a variant of.

    Returns word, form, root, n, n_near and form_n.  ``n`` counts the word over all texts and
    ``n_near`` the words one inserted, deleted or replaced letter away.  ``form`` is the most frequent of
    those (of several the first in code-point order) if it is at least ``MIN_RATIO`` times as
    frequent, else null; ``root`` is where following the forms ends, the word itself if it has none.
    Only A-Z are lower-cased.  Null and empty texts have no words, repeated rows count each time,
    other columns play no part, and an empty table gives no rows.
    """
    if min_letters < 6:
        raise ValueError("an edit leaves half a word alone only in words of six letters or more")
    spark = docs.sparkSession
    words = stored(spark, count_words(docs, min_letters, min_count), "spelling_words")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")
    near = near_words(words, min_letters).groupBy("word", "n").agg(F.count("*").alias("n_near"), best)
    frequent = -F.col("best.minus_n") >= MIN_RATIO * F.col("n")
    near = stored(spark, near.select("word", "n_near", F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.minus_n")).alias("form_n")), "spelling_near")
    found = near.join(roots(near.where("form is not null")), "word", "left")
    return words.join(found, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
