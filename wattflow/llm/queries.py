"""The corpus operators applied to the tables of a data folder.

Every function takes ``(spark, folder)`` and returns one row per document, page
or group over the whole table.  Digest columns stand in for long results, so
that two runs can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattflow.llm import (
    contamination,
    exact_dedup,
    licenses,
    main_text,
    pieces,
    quality,
    ranked_search,
    repeats,
    shingle_join,
    simhash,
    toxicity,
)
from wattflow.tables import read_table

TOXIC_FROM = 0.3
GOOD_FROM = 0.5


def fold(folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in a ten-word window of a benchmark item, and the items found."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = contamination.find_contamination(documents, read_table(spark, folder, "benchmark"), "found")
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"), "found.spans", "found.items")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document by its nearest labelled examples; fold 2 of 4 is held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    index = toxicity.build_index(documents, read_table(spark, folder, "labels"), learn=fold(4) != 2)
    scored = toxicity.score_toxicity(documents, index, "found")
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "found.score",
                         (F.col("found.score") >= TOXIC_FROM).cast("int").alias("predicted"), "found.evidence")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learnt from good examples and unlabelled text; fold 1 of 3 is held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scorer = quality.fit_quality(documents, read_table(spark, folder, "labels"), learn=fold(3) != 1)
    return quality.score_quality(documents, scorer, "found").select(
        "doc_id", (fold(3) == 1).alias("held_out"), "found.score",
        (F.col("found.score") >= GOOD_FROM).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest document id in its near-duplicate group."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the copy that stays, the number of copies, and the digest of its text."""
    return exact_dedup.copy_groups(read_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of each document, and whether decoding them gives back the text."""
    return encode_and_decode(read_table(spark, folder, "documents").select("doc_id", "text"))


def encode_and_decode(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_pieces``, ``pieces`` and ``exact`` (the decoded pieces equal the text)."""
    vocabulary = pieces.Vocabulary.load(piece_model())
    encoded = pieces.encode(documents.select("doc_id", "text"), vocabulary, "pieces")
    return pieces.decode(encoded, vocabulary, "pieces", "decoded").select(
        "doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats 100 bytes that start earlier, and a digest of what is left."""
    return repeats.remove_repeats(read_table(spark, folder, "documents")).drop("kept")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages, "found").select("page_id", "url", "found.text", "found.n_chars")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every line or block of a document that states a licence."""
    return licenses.find_licenses(read_table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that score highest for each benchmark item."""
    return ranked_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose three-word shingles have a Jaccard similarity of 0.9 or more, as groups."""
    return shingle_join.similar_groups(read_table(spark, folder, "documents"))
