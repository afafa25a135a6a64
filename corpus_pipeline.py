"""From raw documents to token ids: a corpus prepared for training in five stages.

Each stage takes ``(spark, docs, folder)``, where ``docs`` are the documents
that the stage before kept and ``folder`` holds the other tables.  ``run``
writes every stage's result as Parquet to the shared checkpoint folder and
reads it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattflow.llm import contamination, exact_dedup, quality, queries, simhash
from wattflow.llm.batches import free_name
from wattflow.session import job_dir
from wattflow.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    scorer = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    into = free_name(docs, "quality")
    scored = quality.score_quality(docs, scorer, into)
    return scored.where(scored[into]["score"] >= queries.GOOD_FROM).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a window of any benchmark item."""
    into = free_name(docs, "found")
    found = contamination.find_contamination(docs, read_table(spark, folder, "benchmark"), into)
    return found.where(found[into]["n_hit"] == 0).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of each document that is left."""
    return queries.encode_and_decode(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; returns what the last one wrote."""
    docs, out = read_table(spark, folder, "documents"), job_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
