"""Judging page URLs by host and path rules, and by a small model where no rule applies.

The model is a logistic regression on hashed character n-grams of host and path. It is fitted once
on a small labelled table; its weights then stand in the query as one constant array, so judging
a URL is a plain column expression without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 4096
GRAM_SIZES = (3, 4, 5)

# (host, start of the path, verdict)
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# Made-up hosts that show what the model should learn: names of sites to block, and ordinary names.
BLOCKED_NAMES = """casino-win free-bets cheap-pills spam-farm adult-x ads-track poker-bonus hot-dates pill-shop win-cash
xxx-video bet-now casino-royal replica-watch viagra-store click-ads free-casino adult-chat spam-mail loan-fast
track-ads slots-free cheap-meds betting-tips porn-tube""".split()
ALLOWED_NAMES = """library museum weather gardening history-notes physics recipes cityhall school travel-diary bookshop
research openmaps orchestra football newsroom kitchen birdwatch railway archive teaching farmhouse mountain theatre
lighthouse translation northern heritage standard thinking""".split()


def seed_labels(spark: SparkSession) -> DataFrame:
    """The labelled table that the model is fitted on by default: url and label (1: block)."""
    names = lambda ns, label: [F.struct(F.lit(n).alias("name"), F.lit(label).alias("label")) for n in ns]
    forms = ("https://www.{}.example.com/en/12", "http://{}.example.org/fr/9.html", "https://blog.{}.example.com/de/7?page=2")
    rows = spark.range(1).select(F.explode(F.array(*names(BLOCKED_NAMES, 1.0), *names(ALLOWED_NAMES, 0.0))).alias("r"))
    urls = F.array(*[F.replace(F.lit(f), F.lit("{}"), F.col("r.name")) for f in forms])
    return rows.select(F.explode(urls).alias("url"), "r.label")


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, between the first ``://`` and the next ``/``, ``?`` or ``#``, and path, up to ``?`` or ``#``; empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    return lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def with_characters(parts: DataFrame) -> DataFrame:
    """Add the characters of host and path, with a border mark at either end, as arrays."""
    edged = lambda c: F.split(F.concat(F.lit("^"), F.col(c), F.lit("$")), "")
    return parts.withColumns({"host_chars": edged("host"), "path_chars": edged("path")})


def _grams(part: str, size: int, buckets: int) -> Column:
    chars = f"{part}_chars"

    def bucket(i: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(part), F.lit(size), *[F.get(chars, i + k) for k in range(size)]), F.lit(buckets))

    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(chars) - size, F.lit(0))), bucket)


def gram_buckets(buckets: int = BUCKETS) -> Column:
    """The distinct buckets of the character n-grams of host and path, from ``with_characters``."""
    grams = [_grams(part, size, buckets) for part in ("host", "path") for size in GRAM_SIZES]
    return F.array_distinct(F.concat(*grams)).cast("array<int>")


def fit_weights(labelled: DataFrame, buckets: int = BUCKETS, most_rows: int = 10_000) -> tuple[list[float], float]:
    """Weights per bucket and the intercept, fitted on at most ``most_rows`` labelled URLs (url, label)."""
    host, path = host_and_path(F.col("url"))
    rows = labelled.filter("label is not null").limit(most_rows).select("label", host.alias("host"), path.alias("path"))
    rows = with_characters(rows).select(F.col("label").cast("double").alias("label"), gram_buckets(buckets).cast("array<string>").alias("grams"))
    vectors = CountVectorizerModel.from_vocabulary([str(b) for b in range(buckets)], "grams", "features")
    model = LogisticRegression(regParam=0.01, standardization=False, maxIter=60).fit(vectors.transform(rows))
    return [float(w) for w in model.coefficients.toArray()], float(model.intercept)


def rule_name(rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Rule and verdict of the longest rule that fits the columns host and path, else null."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for host, start, says in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(start)
        name, verdict = F.when(fits, host + start).otherwise(name), F.when(fits, says).otherwise(verdict)
    return name, verdict


def judge_urls(
    pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, id_col: str = "page_id", url_col: str = "url",
    buckets: int = BUCKETS,
) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict (allow or block) and the model's score for block.

    A rule fits its host and all subdomains if the path starts with the rule's; the longest one
    decides. Without a rule the model does: block from a score of 0.5 on. A null URL or one
    without ``://`` has an empty host and path and is allowed. ``rules`` is a short list that
    becomes part of the expression. Repeated rows are judged alike; other columns are not read.
    """
    weights, intercept = fit_weights(labelled, buckets)
    constant = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")
    host, path = host_and_path(F.col(url_col))
    parts = with_characters(pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path")))
    total = F.aggregate(gram_buckets(buckets), F.lit(intercept), lambda s, b: s + F.get(constant, b))
    rule, says = rule_name(rules)
    scored = parts.withColumn("score", F.when(F.col("host") == "", 0.0).otherwise(1 / (1 + F.exp(-total))))
    verdict = F.coalesce(says, F.when(F.col("score") >= 0.5, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), "score")


def url_filter(spark: SparkSession, root: str) -> DataFrame:
    """Judge all pages of the crawl."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"), seed_labels(spark))
