"""GeoJSON FeatureCollection documents to feature rows and typed geometries.

Coordinates are never inferred: Spark's JSON inference turns them into
strings when Polygon and MultiPolygon are mixed.  The document is parsed with
an explicit schema whose ``properties`` and ``geometry`` members are declared
as strings, which keeps their raw JSON text, numbers unquoted.  Geometries are
then parsed by their declared type.

Geometry shape used throughout the library::

    struct<type: string, srid: int, coordinates: array<array<array<array<double>>>>>

The four array levels are part, ring, position and axis (x, y).  A Polygon is
one part; ring 0 of a part is its shell and the others are holes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COORDS = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))
GEOMETRY = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("srid", T.IntegerType()),
        T.StructField("coordinates", COORDS),
    ]
)

DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField(
            "crs",
            T.StructType([T.StructField("properties", T.StructType([T.StructField("name", T.StringType())]))]),
        ),
        T.StructField(
            "features",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("properties", T.StringType()),
                        T.StructField("geometry", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)

GEOMETRY_HEAD = T.StructType(
    [T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())]
)


def features(documents: DataFrame, body: str = "body", key: str = "file_path") -> DataFrame:
    """One row per element of each document's ``features`` array.

    An empty or missing array, or a body that is not JSON, gives no row.
    ``collection_type`` is the root's ``type``; ``crs_name`` the root's
    ``crs.properties.name``; ``properties`` and ``geometry_json`` are JSON text.
    """
    doc = F.from_json(F.col(body), DOCUMENT_SCHEMA, {"mode": "PERMISSIVE"})
    return _flattened(documents.select(F.col(key).alias("file_path"), doc.alias("_d")))


def _flattened(parsed: DataFrame) -> DataFrame:
    """Feature rows of ``parsed`` (file_path, _d), ``_d`` being a document."""
    rows = parsed.select(
        "file_path",
        F.col("_d.type").alias("collection_type"),
        F.col("_d.crs.properties.name").alias("crs_name"),
        F.posexplode("_d.features").alias("feature_ordinal", "_f"),
    )
    if not rows.isStreaming:
        # One large document becomes work for many tasks.  Their number is given, since sizes tell little of the work in a geometry.
        rows = rows.repartition(2 * rows.sparkSession.sparkContext.defaultParallelism)
    return rows.select(
        "file_path",
        F.col("feature_ordinal").cast("int").alias("feature_ordinal"),
        "collection_type",
        "crs_name",
        F.col("_f.properties").alias("properties"),
        F.col("_f.geometry").alias("geometry_json"),
    )


def read_features(spark: SparkSession, path: str, streaming: bool = False, max_files: int | None = None) -> DataFrame:
    """The rows of ``features`` for GeoJSON files, each holding one document of any layout.

    ``path`` is a file, a folder read with all its sub-folders, or a pattern; a stream needs a
    folder or pattern and takes each new file once, at most ``max_files`` in a batch.  Files may be
    compressed.  ``file_path`` is the file's full path.  Spark's JSON reader parses each file as it
    reads it, so a file's text is never a value of its own.
    """
    reader = (spark.readStream if streaming else spark.read).schema(DOCUMENT_SCHEMA).option("multiLine", True).option("recursiveFileLookup", True)
    if streaming and max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    members = F.struct(*DOCUMENT_SCHEMA.names)
    return _flattened(reader.json(path).select(F.col("_metadata.file_path").alias("file_path"), members.alias("_d")))


def _positions_xy(coords: Column) -> Column:
    """Keep x and y of every position; a position with fewer is null."""
    return F.transform(
        coords,
        lambda part: F.transform(
            part,
            lambda ring: F.transform(
                ring, lambda p: F.when(F.size(p) >= 2, F.slice(p, 1, 2))
            ),
        ),
    )


def decode(features_df: DataFrame, srid: Column | None = None) -> DataFrame:
    """Add ``status`` and ``geometry`` to feature rows.

    status is ``null_geometry``, ``unsupported_type``, ``unclosed_ring`` (also for a ring that has
    something else than positions) or ``ok``; geometry is null unless ok.  The srid is 28992
    when the document's crs names it, else 4326, unless ``srid`` is given.
    """
    # Generators, so that what they parse is computed once, whatever is asked of it later.
    parsed = features_df.select("*", F.explode(F.array(F.from_json("geometry_json", GEOMETRY_HEAD))).alias("_head"))
    gtype, raw = F.col("_head.type"), F.col("_head.coordinates")
    parts = F.when(gtype == "Polygon", F.array(F.from_json(raw, COORDS.elementType))).when(gtype == "MultiPolygon", F.from_json(raw, COORDS))
    parsed = parsed.select("*", F.explode(F.array(_positions_xy(parts))).alias("_parts"))
    closed = F.forall(
        F.flatten("_parts"),
        lambda ring: (F.size(ring) >= 4) & (F.element_at(ring, 1) == F.element_at(ring, -1)) & F.forall(ring, lambda p: p.isNotNull()),
    )
    status = (
        F.when(F.col("geometry_json").isNull() | (F.col("geometry_json") == "null"), "null_geometry")
        .when(~F.coalesce(gtype.isin("Polygon", "MultiPolygon"), F.lit(False)), "unsupported_type")
        .when(F.coalesce(closed, F.lit(False)), "ok")
        .otherwise("unclosed_ring")
    )
    if srid is None:
        srid = F.when(F.contains("crs_name", F.lit("28992")), 28992).otherwise(4326)
    geometry = F.struct(gtype.alias("type"), srid.cast("int").alias("srid"), F.col("_parts").alias("coordinates"))
    judged = parsed.select("*", F.explode(F.array(status)).alias("status"))
    return judged.select(*features_df.columns, "status", F.when(F.col("status") == "ok", geometry).alias("geometry"))


def property_text(name: str, properties: str = "properties") -> Column:
    """A feature property as text: strings unquoted, numbers as written."""
    return F.get_json_object(F.col(properties), f"$.{name}")


def geometry_json(geometry: Column) -> Column:
    """GeoJSON text of a geometry; a Polygon is written with three levels."""
    poly = F.to_json(F.struct(geometry["type"].alias("type"), geometry["coordinates"][0].alias("coordinates")))
    multi = F.to_json(F.struct(geometry["type"].alias("type"), geometry["coordinates"].alias("coordinates")))
    return F.when(geometry.isNull(), F.lit(None)).when(geometry["type"] == "Polygon", poly).otherwise(multi)


def feature_line(geometry: Column, properties_json: Column) -> Column:
    """One GeoJSON Feature as a line of text."""
    return F.concat(
        F.lit('{"type":"Feature","geometry":'),
        F.coalesce(geometry_json(geometry), F.lit("null")),
        F.lit(',"properties":'),
        F.coalesce(properties_json, F.lit("null")),
        F.lit("}"),
    )
