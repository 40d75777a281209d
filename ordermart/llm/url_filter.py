"""Allowing or blocking URLs by host and path rules, and by a classifier where no rule fits."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.session import scratch_path
from ordermart.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
#: URLs that the classifier learns from, at most; those with the smallest hashes.
TRAINING_URLS = 2000
BUCKETS = 1 << 12
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, from a path on (``host/path``)."""

    verdict: str
    prefix: str


RULES = (
    Rule(ALLOW, "org/"),
    Rule(BLOCK, "example.org/es/"),
    Rule(BLOCK, "example.org/en/1"),
    Rule(ALLOW, "com/fr/"),
    Rule(BLOCK, "com/de/"),
)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, _LETTERS, _LETTERS.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to a query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule (length, verdict, prefix) for a host and path, or NULL."""
    fits = []
    for verdict, prefix in rules:
        at = prefix.index("/")
        hosts = F.concat(F.lit("."), host).endswith("." + prefix[:at])
        fits.append(F.when(hosts & path.startswith(prefix[at:]), F.struct(
            F.lit(len(prefix)).alias("length"), F.lit(verdict).alias("verdict"), F.lit(prefix).alias("prefix"))))
    return F.array_max(F.array(*fits))


def _features(urls: DataFrame) -> DataFrame:
    """Hashed runs of three and four characters of host and path; ``^`` and ``$`` mark the host's ends."""
    text = F.concat(F.lit("^"), "host", F.lit("$"), "path")
    places = F.sequence(F.lit(0), F.greatest(F.length(text) - 3, F.lit(0)))

    def runs(chars: Column, n: int) -> Column:
        return F.transform(places, lambda i: F.concat_ws("", *[F.get(chars, i + k) for k in range(n)]))

    # The text is split once, as the only member of an array, and not again for each of its runs.
    grams = F.transform(F.array(F.split(text, "")), lambda chars: F.concat(runs(chars, 3), runs(chars, 4)))[0]
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=BUCKETS, binary=True)
    return hashing.transform(urls.withColumn("grams", grams)).drop("grams")


def train(labelled: DataFrame) -> LogisticRegressionModel:
    """Logistic regression on a small table of URLs (host, path, verdict), at most TRAINING_URLS of them."""
    rows = labelled.select("host", "path", "verdict").distinct()
    rows = rows.orderBy(F.xxhash64("host", "path"), "host", "path").limit(TRAINING_URLS)
    rows = rows.withColumn("blocked", (F.col("verdict") == BLOCK).cast("double"))
    model = LogisticRegression(labelCol="blocked", regParam=0.01, maxIter=30, aggregationDepth=2).fit(_features(rows))
    # Read back, the model is its weights alone; a fitted one also holds on to its training data, which tasks needn't get.
    path = scratch_path(labelled.sparkSession, "url_model")
    model.save(path)
    return LogisticRegressionModel.load(path)


def judge(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Judge the url of every row of ``pages`` (page_id, url).

    The longest rule that fits decides. URLs that a rule decides are also the labelled table from which the
    classifier learns to judge the others. Returns page_id, host, path, rule (NULL if none fits) and verdict,
    one row per row, repeated rows included. A NULL url, or one without ``://``, has an empty host and path
    and is judged by the classifier. Where no rule fits any row, there is nothing to learn from and
    the others are allowed. Other columns are ignored.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = urls.withColumn("_rule", rule_for(F.col("host"), F.col("path"), rules))
    labelled = urls.where("_rule is not null").select("host", "path", F.col("_rule.verdict").alias("verdict"))
    learned = F.lit(ALLOW)
    if not labelled.isEmpty():
        urls = train(labelled).transform(_features(urls))
        learned = F.when(F.col("prediction") == 1.0, BLOCK).otherwise(ALLOW)
    return urls.select(
        "page_id", "host", "path", F.col("_rule.prefix").alias("rule"),
        F.coalesce(F.col("_rule.verdict"), learned).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block the URL of every crawled page."""
    return judge(read_table(spark, folder, "pages"))
