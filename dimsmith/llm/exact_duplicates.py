"""Exact duplicates, found with aggregates and joins only.

Texts are equal when they are identical without white space.  Copies are
combined in three steps, so that a text with very many copies never meets in
one place: inside each input partition, then per salt, then over the salts.
Every step groups by the whole text beside its digest, so a digest that two
texts share cannot merge them.

Only the winners' digests travel back to the documents.  Should two different
texts ever have the same SHA-256, the job stops with an error instead of
giving one text's answer to the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.llm.tables import written

SALTS = 16
_WHITE_SPACE = r"[\x20\x09-\x0D]+"


def bare_text(text: Column) -> Column:
    """The text without white space (space and the ASCII controls 9-13)."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _WHITE_SPACE, "")


def duplicate_winners(docs: DataFrame) -> DataFrame:
    """One row per distinct text: ``text_sha256``, ``keep_id``, ``group_size``.

    The row that stays is the one with the most characters, white space
    included; then the one with the smallest ``doc_id`` (missing ids last).
    """
    text = F.col("text")
    rank = F.struct((-F.coalesce(F.length(text), F.lit(0))).alias("length"), F.col("doc_id").isNull().alias("unnamed"),
                    F.col("doc_id").alias("doc_id"))
    rows = docs.select(bare_text(text).alias("content"), rank.alias("best"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"))
    salted = (rows.withColumn("text_sha256", F.sha2("content", 256))
              .groupBy("text_sha256", "content", "salt").agg(F.min("best").alias("best"), F.count(F.lit(1)).alias("n")))
    whole = salted.groupBy("text_sha256", "content").agg(F.min("best").alias("best"), F.sum("n").alias("n"))
    return (whole.groupBy("text_sha256")
            .agg(F.count(F.lit(1)).alias("texts"), F.min("best").alias("best"), F.sum("n").alias("n"))
            .select("text_sha256",
                    F.when(F.col("texts") == 1, F.col("best.doc_id"))
                    .otherwise(F.raise_error(F.lit("two different texts have the same SHA-256"))).alias("keep_id"),
                    F.col("n").alias("group_size")))


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Tell for every document which copy of its text stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  Returns
    one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the text without white space).  A missing text counts
    as empty.  Rows that repeat a ``doc_id`` and text are one document
    delivered twice: both count in ``group_size`` and get the same answer.
    """
    winners = written(duplicate_winners(docs), "winners")
    digests = docs.select("doc_id", F.sha2(bare_text(F.col("text")), 256).alias("text_sha256"))
    return digests.join(winners, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose copy of a text stays.

    Of rows that repeat both ``doc_id`` and text, one stays.
    """
    winners = written(duplicate_winners(docs), "winners").select("text_sha256", "keep_id")
    digest = F.sha2(bare_text(F.col("text")), 256)
    named = docs.select(F.struct("*").alias("row"), digest.alias("digest"), F.col("doc_id").alias("id"))
    stay = named.join(winners, (F.col("digest") == F.col("text_sha256")) & F.col("id").eqNullSafe(F.col("keep_id")),
                      "left_semi")
    return stay.dropDuplicates(["digest", "id"]).select("row.*")


def exact_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose texts differ in white space at most."""
    return exact_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
