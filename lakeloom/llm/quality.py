"""Quality rules: fixed limits, and robust multivariate outliers.

Some documents fail fixed limits: too few words, or too much of the text in
repeated passages.  The others are compared with their like.  Per language and
source a minimum-covariance-determinant estimate finds the centre and spread of
the bulk of the documents; those very far from it, by Mahalanobis distance, are
rejected.  All of it is DataFrame expressions; a model is one row per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.context import read_table, stored
from lakeloom.llm.words import words

WINDOW = 8
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
SYMBOLS = "[#*$%&|<>]"

#: Groups with fewer documents are judged by all of their language, or by all documents.
MIN_GROUP = 200
#: The estimate rests on this share of a group, the closest to its own centre.
COVERAGE = 0.7
CONCENTRATION_STEPS = 3
#: Median of the chi-square distribution with four degrees of freedom.
CHI2_MEDIAN = 3.3567
#: Squared robust distance beyond which a document is rejected.  Ratios of clean text
#: have long tails, so this lies far beyond any quantile of the normal model.
CUTOFF = 500.0
#: Statistics of the outlier test, and the least spread that each is taken to have.
FEATURES = {"word_length": 0.03, "symbols": 0.03, "dup_lines": 0.05, "repeats": 0.05}


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur twice or more; ``windows`` are hashes by position."""
    last = F.size(windows) - 1
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twin = lambda s, k: F.coalesce(F.get(s, k)["h"] == F.get(s, k - 1)["h"], F.lit(False)) | F.coalesce(F.get(s, k)["h"] == F.get(s, k + 1)["h"], F.lit(False))
    # A one-element array lets the sorted windows be named and computed once.
    starts = F.flatten(F.transform(F.array(placed), lambda s: F.transform(F.filter(F.sequence(F.lit(0), last), lambda k: twin(s, k)), lambda k: F.get(s, k)["i"])))
    covered = F.aggregate(
        F.sort_array(starts),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda at, i: F.struct((at["words"] + i + WINDOW - F.greatest(at["end"], i)).alias("words"), (i + WINDOW).alias("end")),
    )
    return covered["words"]


def text_statistics(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by counts over the whole text; a null text has none of anything."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        *[c for c in docs.columns if c != "text"],
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.size(lines).alias("_lines"),
        words("text").alias("_words"),
    )
    hashed = counted.select(
        *[c for c in counted.columns if c != "_words"],
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    starts = F.sequence(F.lit(1), F.size("_hashes") - WINDOW + 1)
    windowed = hashed.withColumn("_windows", F.when(F.size("_hashes") > WINDOW, F.transform(starts, lambda i: F.xxhash64(F.slice("_hashes", i, WINDOW))))).drop("_hashes")
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    return windowed.withColumn("n_repeat_words", F.when(repeated, _repeated_words(F.col("_windows"))).otherwise(0).cast("long")).drop("_windows")


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _features() -> dict[str, Column]:
    """Ratios on a log scale; thirty average words are added, so short texts lie near the centre."""
    n = F.col("n_words") + 30
    return {
        "word_length": F.log((F.col("word_chars") + 150) / n),
        "symbols": F.log1p(5 * F.col("n_symbols") / n),
        "dup_lines": F.log1p(5 * F.col("n_dup_lines") / (F.col("_lines") + 10)),
        "repeats": F.log1p(5 * F.col("n_repeat_words") / n),
    }


def _whitened(names: list[str]) -> list[Column]:
    """Forward substitution with the model's Cholesky factor; each step uses ``z_`` of those before."""
    solved: list[Column] = []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"mean_{name}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}_{j}") * F.col(f"z_{j}")
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return solved


def _with_distance(rows: DataFrame, model: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance from the centre of the row's group."""
    out = rows.join(model, "group", how)
    for i, z in enumerate(_whitened(list(FEATURES))):
        out = out.withColumn(f"z_{i}", z)
    return out.withColumn("distance", sum(F.col(f"z_{i}") ** 2 for i in range(len(FEATURES))))


def _estimate(rows: DataFrame) -> DataFrame:
    """Mean and lower Cholesky factor of the covariance of each group."""
    names = list(FEATURES)
    moments = [F.avg(n).alias(f"mean_{n}") for n in names]
    moments += [F.covar_pop(a, b).alias(f"c_{i}_{j}") for i, a in enumerate(names) for j, b in enumerate(names[: i + 1])]
    model = rows.groupBy("group").agg(*moments)
    for i, name in enumerate(names):
        for j in range(i + 1):
            value = F.col(f"c_{i}_{j}") + (FEATURES[name] ** 2 if i == j else 0.0)
            for k in range(j):
                value = value - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            model = model.withColumn(f"l_{i}_{j}", F.sqrt(value) if i == j else value / F.col(f"l_{j}_{j}"))
    return model.select("group", *[f"mean_{n}" for n in names], *[f"l_{i}_{j}" for i in range(len(names)) for j in range(i + 1)])


def robust_model(rows: DataFrame) -> DataFrame:
    """Centre, spread and scale per ``group`` of ``rows``, from the bulk of each group."""
    spark = rows.sparkSession
    names = list(FEATURES)
    start = rows.groupBy("group").agg(*[F.percentile_approx(n, 0.5, 1000).alias(f"mean_{n}") for n in names])
    start = start.select("*", *[F.lit(FEATURES[n] if i == j else 0.0).alias(f"l_{i}_{j}") for i, n in enumerate(names) for j in range(i + 1)])
    model = stored(spark, start, "quality_model")
    for _ in range(CONCENTRATION_STEPS):
        far = _with_distance(rows, model).select(*rows.columns, "distance")
        bulk = far.groupBy("group").agg(F.percentile_approx("distance", COVERAGE, 1000).alias("reach"))
        model = stored(spark, _estimate(far.join(bulk, "group").where("distance <= reach")), "quality_model")
    scale = _with_distance(rows, model).groupBy("group").agg(F.greatest(F.percentile_approx("distance", 0.5, 1000) / CHI2_MEDIAN, F.lit(1.0)).alias("scale"))
    return stored(spark, model.join(scale, "group"), "quality_model")


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge(docs: DataFrame) -> DataFrame:
    """Counts, ``base_failed``, ``distance`` and ``kept`` for ``docs`` (text, lang, source, ...).

    The columns of ``docs`` but for ``text`` pass through; those named like a new column give
    way to it.  Null languages and sources are groups of their own.  Repeated rows are judged each
    for itself, a null text has no words, and an empty table gives no rows.  A group under ``MIN_GROUP`` documents is compared
    with all documents of its language, and if those are too few, with all there are.
    """
    spark = docs.sparkSession
    added = {"text", "base_failed", "distance", "kept", *COUNTS}
    passed = [c for c in docs.columns if c.lower() not in added]
    # Under other names, as they might clash with those used here.
    docs = docs.select("text", "lang", "source", *[F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(passed)])
    statistics = stored(spark, text_statistics(docs).withColumns(_features()), "quality_statistics")
    key, language = F.to_json(F.struct("lang", "source")), F.concat(F.lit("language "), F.to_json(F.struct("lang")))
    sizes = statistics.groupBy(key.alias("key"), language.alias("language")).agg(F.count("*").alias("n"))
    of_language = F.sum("n").over(Window.partitionBy("language"))
    group = F.when(F.col("n") >= MIN_GROUP, F.col("key")).when(of_language >= MIN_GROUP, F.col("language")).otherwise("")
    groups = stored(spark, sizes.select("key", "language", group.alias("group")), "quality_groups")
    # A document serves every model in use that covers it.
    covering = groups.select("key", F.explode(F.array("key", "language", F.lit(""))).alias("group"))
    serves = covering.join(groups.select("group").distinct(), "group", "left_semi")
    keyed = statistics.withColumn("key", key)
    model = robust_model(keyed.where(~base_failed()).join(serves, "key").select("group", *FEATURES))
    judged = _with_distance(keyed.join(groups.select("key", "group"), "key").drop("key"), model, "left")
    distance = F.col("distance") / F.col("scale")
    return judged.select(
        *[F.col(f"_{i}").alias(c) for i, c in enumerate(passed)], *COUNTS, base_failed().alias("base_failed"),
        distance.alias("distance"), (~base_failed() & (F.coalesce(distance, F.lit(0.0)) <= CUTOFF)).alias("kept"),
    )


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge(read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")).drop("lang", "source")
