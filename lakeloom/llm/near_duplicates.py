"""Near-duplicate documents by SetSketch registers and exact verification.

1. Each document becomes its set of word shingles and a sketch of it; documents
   with equal sets form a class, which is compared once.
2. Classes whose sketches agree in a band of registers share a bucket.  Each is
   compared with the first class of its bucket, not with all.
3. A pair is *plausible* if the sketches' joint likelihood leaves the similarity open,
   and a *link* if the full sets say so.  Plausible pairs make clusters, links make
   components.
4. Within a cluster of several components all sets meet in blocks, where a matrix
   product counts what they share; only links that join components come out.
5. Buckets may still hold strangers, often very many that share a common passage.  Similar
   sets have one of their rarest shingles in common, so these classes meet again by such
   shingles, which a common passage is not among.  After that, no pair that met in a bucket is
   undecided.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.context import read_table, ship_package, stored
from lakeloom.llm import setsketch
from lakeloom.llm.batches import release, text_blocks
from lakeloom.llm.shingles import shingle_set
from lakeloom.operators.components import connected_components

BAND_BYTES = 2 * setsketch.ROWS
#: Sets, and shingles in them, that a block holds.
BLOCK_SETS, BLOCK_SHINGLES = 1_000, 1_000_000
#: Bits of the filter on text keys, and of each bitmap that Spark builds for it.
FILTER_BITS, BITMAP_BITS = 1 << 25, 1 << 15
#: Counters that tell rare shingles from frequent ones, however many shingles there are.
COUNTERS = 1 << 17


def _sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, text_key, n_shingles, set_key and sketch of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                sizes, keys, least = [], [], []
                for text in block.column("text"):
                    found = shingle_set(text.as_py(), shingle_words)
                    sizes.append(len(found))
                    keys.append(hashlib.md5(found.tobytes()).digest())
                    least.append(setsketch.least_hashes(found))
                sketches = [row.tobytes() for row in setsketch.registers(np.stack(least))]
                columns = [block.column("doc_id"), block.column("text_key"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(sketches, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "n_shingles", "set_key", "sketch"])
        release()

    schema = "doc_id bigint, text_key bigint, n_shingles bigint, set_key binary, sketch binary"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(run, schema)


def _plausible(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sketches leave open that they are similar enough."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch[c]), "<u2").reshape(-1, setsketch.REGISTERS) for c in ("sketch_a", "sketch_b"))
                keep = setsketch.may_reach(a, b, batch["size_a"].to_numpy(float), batch["size_b"].to_numpy(float), percent / 100)
                yield batch.loc[keep, ["a", "b"]]

    side = lambda n: classes.select(F.col("class").alias(n), F.col("sketch").alias(f"sketch_{n}"), F.col("n_shingles").alias(f"size_{n}"))
    sized = pairs.join(side("a"), "a").join(side("b"), "b")
    return sized.where(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")).mapInPandas(run, "a bigint, b bigint")


def _may_be_wanted(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` without most rows whose text_key is no ``key`` of ``wanted``.

    The keys set bits in a bitmap of fixed size, which every task can hold: 4 MB
    at most, however many keys there are.  More keys let more other rows pass.
    """
    place = lambda key: F.pmod(key, F.lit(FILTER_BITS))
    bucket = lambda key: F.floor(place(key) / BITMAP_BITS).cast("int")
    position = lambda key: place(key) % BITMAP_BITS
    bits = wanted.groupBy(bucket(F.col("key")).alias("_bucket")).agg(F.bitmap_construct_agg(position(F.col("key"))).alias("_bits"))
    byte = F.conv(F.hex(F.substring(F.col("_bits"), F.floor(position(F.col("text_key")) / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    bit = F.floor(byte / F.pow(F.lit(2), position(F.col("text_key")) % 8)) % 2 == 1
    return docs.join(F.broadcast(bits), bucket(F.col("text_key")) == F.col("_bucket")).where(bit).drop("_bucket", "_bits")


def _texts(wanted: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """One text of each class in ``wanted``."""
    spark = docs.sparkSession
    first = stored(spark, classes.join(wanted, "class").select("class", F.col("doc_id").alias("id"), F.col("text_key").alias("key")), "near_duplicate_wanted")
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    return stored(spark, _may_be_wanted(keyed, first).join(first, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))).select("class", "text"), "near_duplicate_texts")


def _links(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = lru_cache(maxsize=64)(lambda text: shingle_set(text, shingle_words))
        for batch in batches:
            keep = []
            for text_a, text_b in zip(batch.column("text_a"), batch.column("text_b"), strict=True):
                a, b = shingles(text_a.as_py()), shingles(text_b.as_py())
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda n: texts.select(F.col("class").alias(n), F.col("text").alias(f"text_{n}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b").mapInArrow(run, "a bigint, b bigint").distinct()


def shared_elements(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of ``sets`` have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = count[number] > 1  # the others are in one set alone
    owner, number = owner[several], (np.cumsum(count > 1) - 1)[number[several]]
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(number[-1]) + 1 if len(number) else 0, 4096):
        part = slice(*np.searchsorted(number, [low, low + 4096]))
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[part], number[part] - low] = 1
        common += has @ has.T
    return common


def _links_in_clusters(members: DataFrame, classes: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links between components of a cluster; ``members`` has class, cluster, component."""
    spark = members.sparkSession
    sized = members.join(classes.select("class", "n_shingles"), "class")
    clusters = sized.groupBy("cluster").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    several = clusters.where("low <> high").select("cluster", F.ceil("blocks").cast("int").alias("blocks"))
    dealt = stored(spark, members.join(several, "cluster").withColumn("block", F.pmod(F.xxhash64("class"), "blocks").cast("int")), "near_duplicate_clusters")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    meeting = dealt.withColumn("other", other).join(texts, "class").select("cluster", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "class", "component", "text")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("class")
        sets = [shingle_set(text, shingle_words) for text in rows["text"]]
        names, component = rows["class"].to_numpy(), rows["component"].to_numpy()
        size, common = np.array([len(x) for x in sets]), shared_elements(sets)
        linked = (100 * common >= percent * (size[:, None] + size - common)) & (component[:, None] < component)
        a, b = np.nonzero(linked)
        # One link joins a class to a component as well as many do.
        return pd.DataFrame({"a": names[a], "b": names[b], "c": component[b]}).drop_duplicates(["a", "c"])[["a", "b"]]

    return meeting.groupBy("cluster", "one", "two").applyInPandas(compare, "a bigint, b bigint")


def _open_classes(shared: DataFrame, clusters: DataFrame) -> DataFrame:
    """Classes (class, cluster) that share a bucket with other clusters; buckets of two are decided."""
    rows = shared.where("members > 2").join(clusters, F.col("class") == F.col("node"), "left").select("bucket", "class", F.coalesce("component", "class").alias("cluster"))
    several = rows.groupBy("bucket").agg(F.min("cluster").alias("low"), F.max("cluster").alias("high")).where("low <> high").select("bucket")
    return stored(shared.sparkSession, rows.join(several, "bucket").select("class", "cluster").distinct(), "near_duplicate_open")


def _frequencies(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """How many shingles of ``texts`` fall to each counter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                np.add.at(counts, shingle_set(text.as_py(), shingle_words) % np.uint64(COUNTERS), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used])], names=["counter", "n"])

    found = np.zeros(COUNTERS, np.int64)
    for row in texts.select("text").mapInArrow(run, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n")).toLocalIterator():
        found[row.counter] = row.n
    return found


def rarest(shingles: np.ndarray, frequency: np.ndarray, percent: int) -> np.ndarray:
    """So many of the rarest shingles of a set that any similar set has one of its own rarest among them.

    A similar set shares at least ``percent`` of a hundred shingles; one more than the rest cannot all be missing.
    """
    order = np.lexsort((shingles, frequency[shingles % np.uint64(len(frequency))]))
    return shingles[order[: len(shingles) - -(-percent * len(shingles) // 100) + 1]]


def _across_clusters(members: DataFrame, classes: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Pairs of ``members`` (class, cluster) from different clusters with a common shingle among their rarest."""
    spark = members.sparkSession
    frequency = spark.sparkContext.broadcast(_frequencies(texts, shingle_words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                found = [rarest(shingle_set(text.as_py(), shingle_words), frequency.value, percent) for text in block.column("text")]
                owners = np.repeat(block.column("class").to_numpy(), [len(x) for x in found])
                yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array(np.concatenate(found).view(np.int64))], names=["class", "shingle"])

    sized = members.join(classes.select("class", "n_shingles"), "class")
    rows = stored(spark, texts.mapInArrow(run, "class bigint, shingle bigint").join(sized, "class"), "near_duplicate_rarest")
    # Most such shingles belong to one cluster, which is settled already.
    several = rows.groupBy("shingle").agg(F.min("cluster").alias("low"), F.max("cluster").alias("high")).where("low <> high").select("shingle")
    rows = stored(spark, rows.join(several, "shingle"), "near_duplicate_rarest")
    other = rows.select(*[F.col(c).alias(f"other_{c}") for c in rows.columns])
    similar_size = 100 * F.least("n_shingles", "other_n_shingles") >= percent * F.greatest("n_shingles", "other_n_shingles")
    met = rows.join(other, (F.col("shingle") == F.col("other_shingle")) & (F.col("cluster") < F.col("other_cluster")) & similar_size)
    return met.select(F.least("class", "other_class").alias("a"), F.greatest("class", "other_class").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (doc_id, text) by chains of near-equal texts.

    Two documents are linked if 100 times their common shingles reach ``percent`` times
    their shingles together.  Returns per row doc_id, text_key, n_shingles, component_id (the
    smallest doc_id in reach) and kept (whether that is its own).  Texts
    without words are linked with nothing.  Rows that repeat a doc_id are grouped
    by their own texts; a group in which every doc_id is null has a null component.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sketched = stored(spark, _sketches(docs, shingle_words), "near_duplicate_sketches")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key"))
    classes = sketched.where("n_shingles > 0").groupBy("set_key").agg(first.alias("f"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    classes = stored(spark, classes.select("set_key", "f.doc_id", "f.text_key", "n_shingles", "sketch", F.monotonically_increasing_id().alias("class")), "near_duplicate_classes")

    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("sketch", 1 + i * BAND_BYTES, BAND_BYTES)) for i in range(setsketch.BANDS)])
    placed = classes.select("class", F.explode(bands).alias("bucket"))
    buckets = placed.groupBy("bucket").agg(F.min("class").alias("head"), F.count("*").alias("members")).where("members > 1")
    shared = stored(spark, placed.join(buckets, "bucket"), "near_duplicate_buckets")
    pairs = shared.where("class <> head").select(F.col("head").alias("a"), F.col("class").alias("b")).distinct()
    plausible = stored(spark, _plausible(pairs, classes, percent), "near_duplicate_pairs")
    texts = _texts(plausible.select(F.explode(F.array("a", "b")).alias("class")).distinct(), classes, docs)
    links = stored(spark, _links(plausible, texts, shingle_words, percent), "near_duplicate_links")
    found, clusters = connected_components(links), connected_components(plausible)

    members = clusters.select(F.col("node").alias("class"), F.col("component").alias("cluster")).join(found, F.col("class") == F.col("node"), "left").select("class", "cluster", F.coalesce("component", "class").alias("component"))
    inside = _links_in_clusters(members, classes, texts, shingle_words, percent)
    strangers = _open_classes(shared, clusters)
    their_texts = _texts(strangers.select("class"), classes, docs)
    across = stored(spark, _plausible(_across_clusters(strangers, classes, their_texts, shingle_words, percent), classes, percent), "near_duplicate_pairs")
    links = links.unionByName(inside).unionByName(_links(across, their_texts, shingle_words, percent))
    found = connected_components(links)

    grouped = classes.join(found, F.col("class") == F.col("node"), "left").select("set_key", "doc_id", F.coalesce("component", "class").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_set = stored(spark, grouped.join(smallest, "component").select("set_key", "component_id"), "near_duplicate_sets")
    result = sketched.select("doc_id", "text_key", "n_shingles", "set_key").join(by_set, "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return result.select("doc_id", "text_key", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all documents, by shingles of two words."""
    return near_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"), shingle_words=2).drop("text_key")
