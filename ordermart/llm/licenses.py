"""Finding known licences by the digest of their normal form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.license_texts import DIGESTS, HEADERS, LICENSES, NAMES, NOTICES, SPELLINGS
from ordermart.sources.tables import read_table


#: A line that names the owner of a copyright, not one of a licence's text that speaks of copyright.
COPYRIGHT_LINE = (
    r"(?im)^[^\p{L}\p{N}\n©(]*(copyright *(\(c\)|©|[0-9<\[]|by )|\(c\) *[0-9]|©|all rights reserved)[^\n]*$"
)


def normal_lines(text: Column) -> Column:
    """The lines of a licence text without what may differ between copies of it.

    Lines that state a copyright become empty; letters are lower-cased; everything but letters and
    digits becomes one space; equivalent spellings become one.
    """
    text = F.regexp_replace(F.coalesce(text, F.lit("")), COPYRIGHT_LINE, "")
    text = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")
    for spelling, usual in SPELLINGS:
        text = F.replace(text, F.lit(spelling), F.lit(usual))
    return F.transform(F.split(text, "\n"), lambda line: F.trim(line))


def whole_text(lines: Column) -> Column:
    """Normal lines as one string: how a text is broken into lines doesn't matter."""
    return F.concat_ws(" ", F.filter(lines, lambda line: line != ""))


def known_digests(spark: SparkSession) -> DataFrame:
    """The digest of every licence text and notice the library knows, as (digest, license)."""
    texts = [*LICENSES, *HEADERS, *((spdx, notice.format(name)) for spdx, name in NAMES for notice in NOTICES)]
    rows = F.array(*[F.struct(F.lit(spdx).alias("license"), F.lit(text).alias("text")) for spdx, text in texts])
    known = spark.range(1).select(F.inline(rows))
    known = known.select(F.md5(whole_text(normal_lines(F.col("text")))).alias("digest"), "license")
    stored = F.array(*[F.struct(F.lit(digest).alias("digest"), F.lit(spdx).alias("license")) for spdx, digest in DIGESTS])
    return known.union(spark.range(1).select(F.inline(stored))).distinct()


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """The licences that documents consist of or that their lines declare.

    The whole text of a document, and each of its lines, is looked up among ``known`` (digest,
    license) by a join on the digest. Returns doc_id, licenses (sorted, without repeats), whole_text (whether the
    document is nothing but a licence) and n_lines (lines that declare one), for
    documents with a find. NULL and empty texts have none. Rows that repeat a doc_id are
    reported together, and so are rows whose doc_id is NULL. Other columns are ignored.
    """
    lines = docs.select("doc_id", normal_lines(F.col("text")).alias("lines"))
    parts = lines.select("doc_id", F.posexplode(F.concat(F.array(whole_text(F.col("lines"))), "lines")))
    found = parts.select("doc_id", (F.col("pos") == 0).alias("whole"), F.md5("col").alias("digest"))
    return found.join(known, "digest").groupBy("doc_id").agg(
        F.array_sort(F.collect_set("license")).alias("licenses"),
        F.max("whole").alias("whole_text"),
        F.count_if(~F.col("whole")).alias("n_lines"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Find the documents that are a known licence text or have a line that puts them under one."""
    return find_licenses(read_table(spark, folder, "documents"), known_digests(spark))
