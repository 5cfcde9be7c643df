"""URL filtering by path templates learned from labelled URLs.

Paths of a host form a tree.  At each level, segments that many of the parent's
URLs share stay as they are, and variable ones (numbers, titles) become
a wildcard.  Segments that a rule names always stay, so that its verdicts say nothing
about their neighbours.  Branches of one parent whose labels do not differ beyond chance are
merged.  A template is rejected if too few of its labelled URLs are good, counted
together with a few imagined good ones, so that doubt favours the URL.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.context import read_table, stored

#: A segment that no rule names stays literal if it holds this share of its parent's URLs, and so many.
LITERAL_SHARE, LITERAL_URLS = 0.02, 5
#: Levels that are told apart; what lies deeper belongs to its ancestor's template.
MAX_DEPTH = 6
#: Weight and purity of the imagined labels.
PRIOR_LABELS, PRIOR_PURITY = 5.0, 0.8
MIN_PURITY = 0.5
#: Standard errors by which neighbouring branches must differ to stay apart.
MERGE_ERRORS = 2.0


@dataclass(frozen=True)
class Rule:
    """A verdict for all URLs of ``host`` and its subdomains under ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def on_host(self) -> Column:
        return (F.col("host") == self.host) | F.endswith(F.col("host"), F.lit("." + self.host))

    def fits(self) -> Column:
        return self.on_host() & F.startswith(F.col("path"), F.lit(self.path))

    def names(self, above: Column, segment: Column) -> Column:
        """Whether the path of the rule reaches into ``segment`` below the path ``above``."""
        here, path = F.concat(above, F.lit("/"), segment, F.lit("/")), F.lit(self.path)
        reaches = F.length(path) > F.length(above) + 1
        return self.on_host() & reaches & (F.startswith(path, here) | F.startswith(here, path))


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


def url_parts(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, with A-Z lower-cased, and ``path``; both are empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    before_query = F.regexp_extract(rest, r"^[^?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    host = F.regexp_extract(before_query, r"^[^/]*", 0)
    return urls.withColumns({
        "host": F.coalesce(F.translate(host, upper, lower), F.lit("")),
        "path": F.coalesce(F.regexp_extract(before_query, r"^[^/]*(/?[\s\S]*)$", 1), F.lit("")),
    })


def longest_rule(rules: tuple[Rule, ...], value: str) -> Column:
    """``name`` or ``verdict`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        found = F.when(rule.fits(), F.lit(getattr(rule, value))).otherwise(found)
    return found


def _templates(urls: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``template``, the path with variable segments as ``*``, and ``parent``, one level up."""
    spark = urls.sparkSession
    segments = F.slice(F.filter(F.split("path", "/"), lambda s: s != ""), 1, MAX_DEPTH)
    rows = stored(spark, urls.withColumn("_segments", segments).withColumns({"template": F.lit(""), "parent": F.lit("")}), "url_templates")
    depth = rows.agg(F.max(F.size("_segments"))).first()[0] or 0
    for level in range(depth):
        rows = rows.withColumn("_segment", F.get("_segments", F.lit(level)))
        counts = rows.where("_segment is not null").groupBy("host", "template", "_segment").agg(F.count("*").alias("_n"))
        totals = counts.groupBy("host", "template").agg(F.sum("_n").alias("_total"))
        frequent = (F.col("_n") >= LITERAL_URLS) & (F.col("_n") >= LITERAL_SHARE * F.col("_total"))
        named = reduce(or_, [rule.names(F.col("template"), F.col("_segment")) for rule in rules], F.lit(False))
        literals = counts.join(totals, ["host", "template"]).where(frequent | named).select("host", "template", "_segment", F.lit(True).alias("_literal"))
        below = F.concat("template", F.lit("/"), F.when(F.col("_literal"), F.col("_segment")).otherwise("*"))
        rows = rows.join(literals, ["host", "template", "_segment"], "left").withColumns({
            "parent": F.when(F.col("_segment").isNull(), F.col("parent")).otherwise(F.col("template")),
            "template": F.when(F.col("_segment").isNull(), F.col("template")).otherwise(below),
        })
        rows = stored(spark, rows.drop("_segment", "_literal"), "url_templates")
    return rows.drop("_segments")


def judge_templates(urls: DataFrame) -> DataFrame:
    """Per (host, template) of ``urls`` (host, template, parent, good) its smoothed purity.

    ``good`` is true, false or, without a label, null.  Templates of one parent
    stand in order of their share of good URLs; one that lies close to the one
    before it joins its branch.  Literal segments hold a share of the parent
    each, so a parent has few of them, however many URLs there are.
    """
    counts = urls.groupBy("host", "parent", "template").agg(F.count("good").alias("labels"), F.count_if("good").alias("good"))
    siblings = Window.partitionBy("host", "parent", F.col("labels") > 0).orderBy("share", "template")
    share = F.when(F.col("labels") > 0, F.col("good") / F.col("labels"))
    pooled = (F.col("good") + F.lag("good").over(siblings)) / (F.col("labels") + F.lag("labels").over(siblings))
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("labels") + 1 / F.lag("labels").over(siblings)))
    apart = F.coalesce(F.col("share") - F.lag("share").over(siblings) > MERGE_ERRORS * error, F.lit(False))
    branch = Window.partitionBy("host", "parent", "has_labels", "branch")
    purity = (F.sum("good").over(branch) + PRIOR_LABELS * PRIOR_PURITY) / (F.sum("labels").over(branch) + PRIOR_LABELS)
    return (
        counts.withColumn("share", share).withColumn("apart", apart.cast("int"))
        .withColumns({"branch": F.sum("apart").over(siblings), "has_labels": F.col("labels") > 0})
        .select("host", "template", "branch", purity.alias("purity"))
    )


def filter_urls(urls: DataFrame, rules: tuple[Rule, ...] = RULES, labels: Column | None = None) -> DataFrame:
    """Add host, path, rule, verdict, template and purity to ``urls`` (url, ...).

    A rule decides where one fits, and its verdicts are labels from which templates learn; templates
    decide the rest.  ``labels`` tells of further URLs whether they are good, and is null for the others: these
    labels may say of a part of a template what holds for all of it.  Null URLs and those without
    ``://`` share an empty host and are allowed unless labels speak against it.  Repeated rows stay repeated,
    columns named like a new one give way to it, and an empty table gives no rows.
    """
    labelled = urls.withColumn("good", (F.lit(None) if labels is None else labels).cast("boolean"))
    labelled = labelled.drop("host", "path", "rule", "verdict", "template", "parent", "purity", "branch")
    known = labelled.drop("good")
    ruled = url_parts(labelled).withColumns({"rule": longest_rule(rules, "name"), "verdict": longest_rule(rules, "verdict")})
    rows = _templates(ruled.withColumn("good", F.coalesce(F.col("verdict") == "allow", "good")), rules)
    verdicts = stored(urls.sparkSession, judge_templates(rows).drop("branch"), "url_verdicts")
    learned = F.when(F.col("purity") < MIN_PURITY, "block").otherwise("allow")
    return rows.join(verdicts, ["host", "template"]).withColumn("verdict", F.coalesce("verdict", learned)).select(*known.columns, "host", "path", "rule", "verdict", "template", "purity")


def url_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return filter_urls(read_table(spark, tables_dir, "pages").select("page_id", "url")).drop("url")
