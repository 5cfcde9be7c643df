"""Language identification by cross-parsing against labelled text.

A text is cut, from left to right, into the longest phrases that occur somewhere
in a language's sample.  Text in that language needs few, long phrases.  The
number of phrases times the logarithm of the sample's length, per letter, estimates
the cross entropy; the language with the lowest estimate wins.

A suffix automaton of the sample finds the phrases: it has a path for every
substring.  Its transitions lie in arrays, so a task advances thousands of
positions at once, one symbol at a time.  Every letter of the samples is a symbol of its
own, however many there are: frequent ones have a table, the others a sorted list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.context import read_table, ship_package
from lakeloom.llm.batches import release

UNKNOWN = "und"
#: Labelled text per language: at most so many documents, and so many symbols of them.
SAMPLE_DOCUMENTS, SAMPLE_SYMBOLS = 60, 30_000
#: Texts are parsed in stretches of this many symbols, side by side.
STRETCH = 256
BLOCK_CHARS = 1_000_000
#: Letters whose transitions lie in the table, which has an entry for each state and symbol.
TABLE_LETTERS = 100


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)


def _squeeze(symbols: np.ndarray) -> np.ndarray:
    """Runs of symbol 0, which stands for all that is not a letter, become one."""
    keep = symbols != 0
    keep[1:] |= symbols[:-1] != 0
    return symbols[keep]


class SuffixAutomaton:
    """Transitions of the suffix automaton of ``symbols`` as flat arrays.

    Entry ``state * width + symbol`` is the next state times ``width``, or 0 where
    no substring goes on that way; state 0 is the start.  Symbols from ``width``
    on have no entries; their transitions are found by search in ``keys``.
    """

    def __init__(self, symbols: list[int], width: int):
        follow, link, length = [{}], [-1], [0]
        last = 0
        for symbol in symbols:
            state = len(follow)
            follow.append({})
            length.append(length[last] + 1)
            link.append(0)
            at, last = last, state
            while at >= 0 and symbol not in follow[at]:
                follow[at][symbol] = state
                at = link[at]
            if at < 0:
                continue
            target = follow[at][symbol]
            if length[target] == length[at] + 1:
                link[state] = target
                continue
            split = len(follow)
            follow.append(dict(follow[target]))
            length.append(length[at] + 1)
            link.append(link[target])
            link[target] = link[state] = split
            while at >= 0 and follow[at].get(symbol) == target:
                follow[at][symbol] = split
                at = link[at]
        self.width = width
        self.next = np.zeros(len(follow) * width, np.int32)
        others = {}
        for state, edges in enumerate(follow):
            for symbol, target in edges.items():
                if symbol < width:
                    self.next[state * width + symbol] = target * width
                else:
                    others[(state * width << 21) + symbol] = target * width  # 21 bits hold any code point
        self.keys = np.array([*sorted(others), np.iinfo(np.int64).max], np.int64)
        self.targets = np.array([*(others[key] for key in sorted(others)), 0], np.int32)

    def _follow(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The next state of each of ``states``, or 0."""
        if symbols.max(initial=0) < self.width:
            return self.next[states + symbols]
        listed = symbols >= self.width
        to = self.next[states + np.where(listed, 0, symbols)]
        keys = (states[listed].astype(np.int64) << 21) + symbols[listed]
        at = np.searchsorted(self.keys, keys)
        to[listed] = np.where(self.keys[at] == keys, self.targets[at], 0)
        return to

    def phrases(self, columns: list[np.ndarray]) -> np.ndarray:
        """Longest-match phrases of each stretch; ``columns[i]`` holds the i-th symbols.

        Stretches are sorted by length, longest first, so columns only get shorter.
        """
        state = np.zeros(len(columns[0]), np.int32)
        count = np.ones(len(columns[0]), np.int32)
        for i, symbols in enumerate(columns):
            live = state[: len(symbols)]
            to = self._follow(live, symbols)
            stuck = to == 0
            if i:
                count[: len(symbols)] += stuck | (live == 0)  # at the start again: an unknown symbol ended
            state[: len(symbols)] = np.where(stuck, self._follow(np.zeros_like(live), symbols), to)
        return count


@lru_cache(maxsize=1)
def _model(samples: tuple[tuple[str, str], ...]):
    """Symbol of each code point, and per language its automaton and phrase cost."""
    texts = {lang: _codes(text) for lang, text in samples}
    known, times = np.unique(np.concatenate(list(texts.values())), return_counts=True)
    known = known[np.argsort(-times, kind="stable")]
    known = known[_letters()[known]]
    symbol_of = _letters().astype(np.min_scalar_type(len(known) + 2))  # 1: a letter that no sample holds
    symbol_of[known] = np.arange(2, 2 + len(known))
    width = 2 + min(len(known), TABLE_LETTERS)
    models = []
    for lang, codes in texts.items():
        symbols = _squeeze(symbol_of[codes])[:SAMPLE_SYMBOLS]
        models.append((lang, SuffixAutomaton(symbols.tolist(), width), math.log2(len(symbols) + 2)))
    return symbol_of, models


def classify(texts: list[str | None], samples: tuple[tuple[str, str], ...]) -> list[tuple[str, float]]:
    """Language and score of each text."""
    if not samples:
        return [(UNKNOWN, 0.0)] * len(texts)
    symbol_of, models = _model(samples)
    parsed = [_squeeze(symbol_of[_codes(text)]) if text else np.zeros(0, np.uint8) for text in texts]
    has_letter = np.array([bool(p.any()) for p in parsed], bool)
    lengths = np.array([len(p) for p in parsed])
    owner = np.repeat(np.arange(len(parsed)), -(-lengths // STRETCH))
    if not has_letter.any():
        return [(UNKNOWN, 0.0)] * len(texts)
    flat = np.concatenate(parsed)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(-(-lengths // STRETCH)) - -(-lengths // STRETCH), -(-lengths // STRETCH))
    start = (np.cumsum(lengths) - lengths)[owner] + number * STRETCH
    size = np.minimum(lengths[owner] - number * STRETCH, STRETCH)
    order = np.argsort(-size, kind="stable")
    start, size, owner = start[order], size[order], owner[order]
    live = np.searchsorted(-size, -np.arange(STRETCH), side="left")
    columns = [flat[start[:n] + i] for i, n in enumerate(live.tolist()) if n]
    costs = np.stack([np.bincount(owner, automaton.phrases(columns), len(parsed)) * cost for _, automaton, cost in models])
    best = costs.argmin(0)
    ranked = np.sort(costs, axis=0)
    margin = 1 - ranked[0] / np.maximum(ranked[min(1, len(models) - 1)], 1e-9) if len(models) > 1 else np.ones(len(parsed))
    return [(models[b][0], float(m)) if letter else (UNKNOWN, 0.0) for b, m, letter in zip(best, margin, has_letter, strict=True)]


def has_letter(text: str) -> Column:
    return F.col(text).rlike(r"\p{L}")


def language_samples(labelled: DataFrame) -> tuple[tuple[str, str], ...]:
    """Sample text per value of ``lang``, from ``labelled`` (doc_id, text, lang).

    The sample is bounded by ``SAMPLE_DOCUMENTS`` and ``SAMPLE_SYMBOLS`` and does not
    grow with the table.  Documents come in the order of a hash of their id;
    those beyond a tenth of the symbols serve only if shorter ones run out.
    """
    order = Window.partitionBy("lang").orderBy(F.length("text") > SAMPLE_SYMBOLS // 10, F.xxhash64("doc_id"), "doc_id", "text")
    rows = (
        labelled.where(F.col("lang").isNotNull() & has_letter("text"))
        .select("lang", "text", F.row_number().over(order).alias("rank"))
        .where(F.col("rank") <= SAMPLE_DOCUMENTS)
        .select("lang", "rank", F.substring("text", 1, 2 * SAMPLE_SYMBOLS).alias("text"))
        .collect()
    )
    texts: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["rank"])):
        texts.setdefault(row["lang"], []).append(row["text"])
    return tuple((lang, "\n".join(parts)) for lang, parts in texts.items())


def identify(docs: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, from the whole ``text`` alone.

    ``score`` is how much cheaper the winner is than the next language, 0 to 1; of
    equally cheap languages the first by name wins.  A null text, or one
    without letters, is ``und`` with score 0, and so is every text if there are no
    samples.  Existing columns of these names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(samples)

    @F.arrow_udf("struct<lang_pred string, score double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found, block, held = [], [], 0
            for text in batch:
                block.append(text.as_py())
                held += len(block[-1] or "")
                if held > BLOCK_CHARS:
                    found += classify(block, shared.value)
                    block, held = [], 0
            found += classify(block, shared.value) if block else []
            yield pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])
        release(_model)

    kept = docs.drop("lang_pred", "score")
    return kept.withColumn("_language", predict("text")).select(*kept.columns, "_language.lang_pred", "_language.score")


def held_out(doc_id: str = "doc_id"):
    """A fixed fifth of the documents, never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def identify_documents(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents outside the held-out fifth, and judge all."""
    samples = language_samples(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), samples).select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")


def language_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    return identify_documents(read_table(spark, tables_dir, "documents"))
