"""Shards of near equal bytes by k-d tree partitioning.

The tree splits the documents at a weighted median of bytes along the metadata
dimension in which they spread widest, and goes on in both halves.  Medians are
found by counting bytes in ranges of an order key and then in ranges of the
decisive range, so no step sorts the table or gathers rows in one place.
Documents with equal texts have equal keys down to the last digits: a split falls
between two texts unless one text's copies outweigh the allowed imbalance.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.context import read_table, stored

#: An order key has a dimension's value, a hash of the text and the row's own hash.
VALUE_BITS, TEXT_BITS, ROW_BITS = 20, 20, 20
KEY_BITS = VALUE_BITS + TEXT_BITS + ROW_BITS
DIGIT_BITS = 10
#: A split may miss its share of bytes by this part of the node.
IMBALANCE = 0.001


@dataclass
class Node:
    """A part of the documents: ``shards`` of them from number ``first`` on."""

    first: int
    shards: int
    dimension: str | None = None
    cut: int = 0
    low: Node | None = None
    high: Node | None = None

    def leaf(self) -> Column:
        """The number of the leaf, as far as the tree has grown, in which a row lies."""
        if self.low is None:
            return F.lit(self.first)
        return F.when(F.col(self.dimension) < self.cut, self.low.leaf()).otherwise(self.high.leaf())


def _order_keys(spark: SparkSession, rows: DataFrame, dimensions: list[str]) -> DataFrame:
    """Replace each dimension (double) by its order key; nulls come first."""
    ends = rows.agg(*[f(d).alias(f"{n}_{d}") for d in dimensions for n, f in (("min", F.min), ("max", F.max))]).first()
    ties = F.shiftleft(F.xxhash64("text_key").bitwiseAND((1 << TEXT_BITS) - 1), ROW_BITS).bitwiseOR(F.xxhash64("row").bitwiseAND((1 << ROW_BITS) - 1))
    keys = {}
    for d in dimensions:
        low, span = ends[f"min_{d}"] or 0.0, (ends[f"max_{d}"] or 0.0) - (ends[f"min_{d}"] or 0.0)
        value = F.coalesce(F.floor((F.col(d) - low) / (span or 1.0) * ((1 << VALUE_BITS) - 2)) + 1, F.lit(0))
        keys[d] = F.shiftleft(value.cast("long"), TEXT_BITS + ROW_BITS).bitwiseOR(ties)
    return stored(spark, rows.withColumns(keys), "shard_keys")


def _cuts(rows: DataFrame, nodes: dict[int, Node], sizes: dict[int, int], leaf: Column) -> None:
    """Find the cut of each node: the key below which lies its share of the bytes."""
    begin = dict.fromkeys(nodes, 0)
    below = dict.fromkeys(nodes, 0)
    bits = KEY_BITS
    search = set(nodes)
    while search and bits > 0:
        bits -= DIGIT_BITS
        key = F.coalesce(*[F.when(F.col("node") == n, F.col(nodes[n].dimension) - begin[n]) for n in search])
        counted = (
            rows.withColumn("node", leaf).where(F.col("node").isin(*search))
            .select("node", F.shiftright(key, bits).alias("digit"), "size")
            .where((F.col("digit") >= 0) & (F.col("digit") < 1 << DIGIT_BITS))
            .groupBy("node", "digit").agg(F.sum("size").alias("size")).collect()
        )
        digits: dict[int, list[tuple[int, int]]] = {}
        for row in counted:
            digits.setdefault(row["node"], []).append((row["digit"], row["size"]))
        for n in list(search):
            node = nodes[n]
            want = sizes[n] * (node.shards // 2) / node.shards
            total = below[n]
            for digit, size in sorted(digits[n]):
                if total + size >= want:
                    break
                total += size
            start = begin[n] + (digit << bits)
            # The boundary on either side of the decisive digit may be near enough.
            if min(want - total, total + size - want) <= IMBALANCE * sizes[n] or bits == 0:
                node.cut = start if want - total <= total + size - want else start + (1 << bits)
                search.discard(n)
            begin[n], below[n] = start, total


def grow_tree(rows: DataFrame, dimensions: list[str], shards: int) -> Node:
    """The tree over ``rows`` (order keys, size) with ``shards`` leaves."""
    root = Node(0, shards)
    open_nodes = {0: root} if shards > 1 else {}
    while open_nodes:
        leaf = root.leaf()
        spread = [(F.max(d) - F.min(d)).alias(d) for d in dimensions]
        found = rows.withColumn("node", leaf).where(F.col("node").isin(*open_nodes)).groupBy("node").agg(F.sum("size").alias("size"), *spread).collect()
        for row in found:
            open_nodes[row["node"]].dimension = max(dimensions, key=lambda d: row[d])
        sizes = {row["node"]: row["size"] for row in found}
        for n in open_nodes.keys() - sizes.keys():  # a single row outweighed its share: nothing is left to split
            open_nodes[n].dimension, sizes[n] = dimensions[0], 0
        _cuts(rows, {n: open_nodes[n] for n, size in sizes.items() if size}, sizes, leaf)
        children = []
        for node in open_nodes.values():
            half = node.shards // 2
            node.low, node.high = Node(node.first, half), Node(node.first + half, node.shards - half)
            children += [node.low, node.high]
        open_nodes = {c.first: c for c in children if c.shards > 1}
    return root


def text_order(column: str) -> Column:
    """A number that orders strings by their first six bytes."""
    return F.conv(F.rpad(F.hex(F.substring(F.col(column).cast("binary"), 1, 6)), 12, "0"), 16, 10).cast("double")


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Deal ``docs`` (doc_id, text, lang, source) into ``shards`` of near equal bytes.

    Dimensions are the length, language and source.  A document's size is that of
    its text in UTF-8 plus one; a null text has none.  Returns per document its
    shard and ``slot``, its place there, gapless from 0.  Repeated rows are dealt
    out like others; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = stored(
        spark,
        docs.select(
            "doc_id", (F.length(content) + 1).cast("long").alias("size"), F.crc32(content).alias("text_crc32"), F.xxhash64("text").alias("text_key"),
            F.monotonically_increasing_id().alias("row"),
            F.log2(F.length(content) + 1).alias("length"), text_order("lang").alias("lang"), text_order("source").alias("source"),
        ),
        "shard_rows",
    )
    dimensions = ["length", "lang", "source"]
    keyed = _order_keys(spark, rows, dimensions)
    dealt = keyed.select("doc_id", "size", "text_crc32", "row", F.shiftright("row", 33).alias("part"), grow_tree(keyed, dimensions, shards).leaf().cast("int").alias("shard"))
    dealt = stored(spark, dealt, "shards")
    # A place is that within the part that one task wrote, after all earlier parts.
    parts = dealt.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("shard", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")) - 1
    return dealt.withColumn("place", place).join(parts, ["shard", "part"]).select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"))


def sharding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    placed = shard_documents(read_table(spark, tables_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
