"""Exact deduplication that stays even when one text makes up much of the corpus.

Copies are merged in three stages.  Each map task first merges the copies it
reads (Spark's partial aggregation).  The survivors of a text are spread over
salted groups and merged there.  The winners of the salted groups, at most one
per salt, are merged last.  Every stage groups by the digest and the full text,
so two texts are merged only if they are equal throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattflow.llm.batches import free_name

SALTS = 8


def normalised(text: str) -> Column:
    """The compared text: unchanged, with null as empty."""
    return F.coalesce(F.col(text), F.lit(""))


def digest(text: str) -> Column:
    return F.sha2(normalised(text).cast("binary"), 256)


def merge_copies(documents: DataFrame, order: str, *, text: str = "text", salts: int = SALTS) -> DataFrame:
    """One row per distinct text: ``digest``, ``text``, ``keep_id`` (largest ``order``) and ``group_size``."""
    local = documents.select(digest(text).alias("digest"), normalised(text).alias("text"),
                             F.col(order).alias("id"), F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"))
    salted = local.groupBy("digest", "text", "salt").agg(F.max("id").alias("id"), F.count("*").alias("n"))
    return salted.groupBy("digest", "text").agg(F.max("id").alias("keep_id"), F.sum("n").alias("group_size"))


def copy_groups(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", salts: int = SALTS) -> DataFrame:
    """For every document: the copy that stays, how many copies there are, and whether it is the one.

    Columns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    Of equal texts the row with the largest ``doc_id`` stays.  Null and empty
    texts are equal.  Rows that repeat an id and its text are all marked alike.
    The hot side of the last join is split by adaptive execution.
    """
    groups = merge_copies(documents, doc_id, text=text, salts=salts).select("digest", "keep_id", "group_size")
    rows = documents.select(F.col(doc_id).alias("doc_id"), digest(text).alias("digest"))
    return rows.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_copies(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", salts: int = SALTS) -> DataFrame:
    """``documents`` with one row per distinct text, the one with the largest ``doc_id``.

    The stages are those of ``merge_copies``, but the winner's whole row travels
    along, so no join is needed afterwards.  Of rows equal in text and id one
    stays.  A null text stays null if its row wins.
    """
    row, key, salt = (free_name(documents, n) for n in ("row", "text_digest", "salt"))
    whole = free_name(documents, "whole_text")
    first = documents.select(
        digest(text).alias(key), normalised(text).alias(whole), F.pmod(F.spark_partition_id(), F.lit(salts)).alias(salt),
        F.struct(F.col(doc_id).alias("winner_id"), F.col(text).isNull().alias("was_null"),
                 F.struct(*[F.col(c) for c in documents.columns if c != text]).alias("rest")).alias(row))
    largest = F.max_by(row, F.struct(F.col(row)["winner_id"])).alias(row)  # in a struct, null ids sort first
    final = first.groupBy(key, whole, salt).agg(largest).groupBy(key, whole).agg(largest)
    back = F.when(~F.col(row)["was_null"], F.col(whole)).alias(text)
    return final.select(*[back if c == text else F.col(row)["rest"][c].alias(c) for c in documents.columns])
