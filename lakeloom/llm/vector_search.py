"""Nearest neighbours by cross-polytope hashing.

A pseudo-random rotation (three rounds of random signs and a fast Hadamard
transform) turns each unit vector; its bucket is the signed axis nearest to it.
Every row lies in one bucket of each table.  A query probes, in each table, the
buckets whose axes are nearest to it, and what it finds is ranked by the exact
distance between the original vectors.  How many buckets a query probes is fitted on
a bounded sample, so that recall there exceeds a target.  Queries that find too few rows
go on to further buckets, up to all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.context import read_table, ship_package, stored

TABLES = 4
SEED = 5
#: Probes are fitted so that this share of true neighbours is found in the sample.
TARGET_RECALL = 0.96
SAMPLE_ROWS, SAMPLE_QUERIES = 20_000, 200
#: Queries that found too few rows probe so many times the buckets next.
WIDEN = 4
#: Rows and queries that meet in one task at a time.
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 4_000


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row, scaled to keep lengths."""
    n, width, step = x.shape[0], x.shape[1], 1
    while step < width:
        pairs = x.reshape(n, width // (2 * step), 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        step *= 2
    return x / np.sqrt(width)


def axis_scores(vectors: np.ndarray, table: int) -> np.ndarray:
    """Nearness of each row to each signed axis of ``table``; bucket 2i is +i, 2i+1 is -i."""
    width = 1 << max(vectors.shape[1] - 1, 0).bit_length()
    x = np.zeros((len(vectors), width))
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    x[:, : vectors.shape[1]] = vectors / largest
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    signs = np.random.default_rng([SEED, table]).choice([-1.0, 1.0], (3, width))
    for flip in signs:
        x = hadamard(x * flip)
    return np.stack([x, -x], axis=2).reshape(len(x), 2 * width)


def probes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` nearest buckets of each row, nearest first."""
    return np.argsort(-axis_scores(vectors, table), axis=1, kind="stable")[:, :count]


def distances(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision, from differences."""
    out = np.empty((len(queries), len(rows)))
    for i, q in enumerate(queries):
        out[i] = np.sqrt(((rows - q) ** 2).sum(axis=1))
    return out


def bucket_count(width: int) -> int:
    """Buckets of a table for vectors of ``width`` components."""
    return 2 << max(width - 1, 0).bit_length()


def fit_probes(sample: np.ndarray, neighbours: int, target: float = TARGET_RECALL) -> int:
    """The fewest probes per table that find ``target`` of the true neighbours in ``sample``."""
    buckets = bucket_count(sample.shape[1])
    queries = sample[:SAMPLE_QUERIES]
    dots = queries @ sample.T
    near = (sample**2).sum(axis=1) - 2 * dots
    near[np.arange(len(queries)), np.arange(len(queries))] = np.inf
    k = min(neighbours, len(sample) - 1)
    if k < 1:
        return buckets
    true = np.argpartition(near, k - 1, axis=1)[:, :k]
    # The first probe, over all tables, that reaches each true neighbour.
    reached = np.full(true.shape, buckets)
    for table in range(TABLES):
        home = probes(sample, table, 1)[:, 0]
        order = np.argsort(probes(queries, table, buckets), axis=1)
        reached = np.minimum(reached, np.take_along_axis(order, home[true], axis=1))
    return min(buckets, int(np.sort(reached, axis=None)[int(np.ceil(target * reached.size)) - 1]) + 1)


def usable(vector: str) -> Column:
    """Whether a vector takes part: not null or zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(-1, width)


def nearest(vectors: DataFrame, is_query: Column, neighbours: int = 10) -> DataFrame:
    """The nearest rows of ``vectors`` (vec_id, embedding) to each query among them.

    Returns query_id, rank from 1, vec_id and score, the Euclidean distance; ties go
    to the smaller vec_id.  Every query gets ``neighbours`` rows, or all others if there are
    fewer.  A query is not its own neighbour; rows that repeat a
    vec_id and its vector count once.  Vectors that are null, zero or hold null or
    non-finite components take no part, nor do rows without a vec_id or with
    another number of components than the most frequent one.

    Equal vectors are searched once: a class of them is represented by its first
    ``neighbours + 1`` ids, which is all that a ranking can use.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    clean = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("is_query"))
    widths = clean.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    if widths is None:
        return spark.createDataFrame([], schema)
    width = widths["width"]

    @F.arrow_udf("binary")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = batch.flatten().to_numpy(zero_copy_only=False).reshape(-1, width) + 0.0  # -0.0 becomes 0.0
            yield pa.array([row.tobytes() for row in rows], pa.binary())

    rows = stored(spark, clean.where(F.size("vector") == width).select("vec_id", "is_query", packed("vector").alias("vector")).withColumn("key", F.sha2("vector", 256)), "vectors")
    first_ids = Window.partitionBy("key").orderBy("vec_id")
    members = rows.dropDuplicates(["key", "vec_id"]).withColumn("place", F.row_number().over(first_ids)).where(F.col("place") <= neighbours + 1)
    classes = stored(spark, members.groupBy("key").agg(F.first("vector").alias("vector"), F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("class", F.monotonically_increasing_id()), "vector_classes")
    queries = stored(spark, rows.where("is_query").select(F.col("vec_id").alias("query_id"), "key").distinct().join(classes.select("key", "class"), "key").select("query_id", "class"), "vector_queries")

    sample = classes.orderBy(F.xxhash64("key"), "key").limit(SAMPLE_ROWS).select("vector").toPandas()
    count = fit_probes(_matrix(sample["vector"], width), neighbours)

    def buckets(first: int, end: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    x = _matrix(batch["vector"], width)
                    found = np.concatenate([probes(x, t, end)[:, first:] + (t << 21) for t in range(TABLES)], axis=1)
                    yield batch.assign(buckets=list(found.astype(np.int32)))
        return run

    indexed = stored(spark, classes.select("class", "vector").mapInPandas(buckets(0, 1), "class bigint, vector binary, buckets array<int>"), "vector_index")

    # Rows and queries of a bucket meet in blocks of bounded size.
    def blocks(df: DataFrame, size: int, name: str) -> DataFrame:
        return df.select(F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    here, there = F.pmod(F.xxhash64("class"), F.col("row_blocks")).cast("int"), F.pmod(F.xxhash64("class"), F.col("query_blocks")).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    def rank(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows):
            return pd.DataFrame({"query": [], "class": [], "score": []}).astype({"query": "int64", "class": "int64"})
        q, x = _matrix(queries["vector"], width), _matrix(rows["vector"], width)
        names, k = rows["class"].to_numpy(), min(neighbours + 1, len(rows))
        out = []
        for name, apart in zip(queries["class"], (distances(q[i : i + 1], x)[0] for i in range(len(q))), strict=True):
            # Everything as near as the last place stays, so ties are settled by id later.
            best = np.flatnonzero(apart <= np.partition(apart, k - 1)[k - 1])
            out.append(pd.DataFrame({"query": name, "class": names[best], "score": apart[best]}))
        return pd.concat(out)

    block = ["bucket", "row_block", "query_block"]

    def search(asking: DataFrame, first: int, end: int) -> DataFrame:
        """What the classes ``asking`` find in their buckets from ``first`` to ``end``."""
        probing = stored(spark, asking.join(classes.select("class", "vector"), "class").mapInPandas(buckets(first, end), "class bigint, vector binary, buckets array<int>"), "vector_probes")
        grid = stored(spark, blocks(indexed, BLOCK_ROWS, "row_blocks").join(blocks(probing, BLOCK_QUERIES, "query_blocks"), "bucket"), "vector_blocks")
        dealt_rows = indexed.select("class", "vector", F.explode("buckets").alias("bucket")).join(grid, "bucket").select("bucket", "class", "vector", here.alias("row_block"), each("query_blocks").alias("query_block"))
        dealt_queries = probing.select("class", "vector", F.explode("buckets").alias("bucket")).join(grid, "bucket").select("bucket", "class", "vector", there.alias("query_block"), each("row_blocks").alias("row_block"))
        return dealt_queries.groupBy(*block).cogroup(dealt_rows.groupBy(*block)).applyInPandas(rank, "query bigint, class bigint, score double")

    def closest(found: DataFrame) -> DataFrame:
        best = Window.partitionBy("query").orderBy("score", F.get("ids", F.lit(0)))
        known = found.dropDuplicates(["query", "class"]).join(classes.select("class", "ids"), "class")
        return stored(spark, known.withColumn("place", F.row_number().over(best)).where(F.col("place") <= neighbours + 1).drop("place"), "vector_found")

    asking = queries.select("class").distinct()
    found = closest(search(asking, 0, count))
    # A query finds itself too.
    wanted = min(neighbours + 1, classes.agg(F.sum(F.size("ids"))).first()[0] or 0)
    while count < bucket_count(width):
        served = found.groupBy("query").agg(F.sum(F.size("ids")).alias("hits")).where(F.col("hits") >= wanted)
        asking = stored(spark, asking.join(served, F.col("class") == F.col("query"), "left_anti"), "vector_asking")
        if asking.isEmpty():
            break
        first, count = count, min(WIDEN * count, bucket_count(width))
        found = closest(found.drop("ids").unionByName(search(asking, first, count)))
    listed = (
        found.select("query", "score", F.explode("ids").alias("vec_id"))
        .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("score", "vec_id"))).alias("near"))
    )
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, neighbours)
    ranked = queries.join(listed, F.col("class") == F.col("query")).select("query_id", F.posexplode(others).alias("at", "hit"))
    return ranked.select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "hit.vec_id", "hit.score")


def vector_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest rows to every hundredth embedding."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
