"""Token totals by source, language and tokenizer version, kept up to date by deltas.

The store is a folder of append-only tables.  A batch of changed documents
becomes signed rows: a new document adds its counts, a deleted one takes its
old counts away, a revised one does both.  Totals are sums of such rows, so a
batch never reads the texts or counts of documents it does not touch.

A batch is committed by one row in the table of commits, written last.  Work
without that row is ignored, and a batch that is committed already is not
applied again, so a failed or repeated run changes nothing.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattflow.llm.batches import annotate

#: How texts are split before byte pairs are merged.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words whose token count a task remembers.
KNOWN_WORDS = 500_000

KEYS = ["source", "lang", "tokenizer"]
SUMS = ["documents", "tokens", "characters"]
LEDGER = "doc_id long, source string, lang string, tokenizer string, documents long, tokens long, characters long"
TOTALS = LEDGER.removeprefix("doc_id long, ")
COMMITS = "batch string, attempt string, at timestamp"


def byte_pair_counter(rank_file: str) -> Callable[[], Callable]:
    """A token counter for a byte-pair vocabulary given as lines of base64 token and rank."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}

    def start():
        import regex
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        split, known = regex.compile(SPLIT).findall, {}

        def size(word: str) -> int:
            if len(known) >= KNOWN_WORDS:
                known.clear()
            n = known[word] = len(encoding.encode_ordinary(word))
            return n

        def count(texts: list[bytes]) -> dict[str, list]:
            out = {"tokens": [], "characters": []}
            for text in (t.decode() for t in texts):
                out["tokens"].append(sum([known.get(w) or size(w) for w in split(text)]))
                out["characters"].append(len(text))
            return out

        return count

    return start


class TokenTotals:
    """The store in ``folder``, counted with ``counter`` under the name ``tokenizer``."""

    def __init__(self, spark: SparkSession, folder: str, tokenizer: str, counter: Callable[[], Callable]) -> None:
        self.spark, self.folder, self.tokenizer, self.counter = spark, folder.rstrip("/"), tokenizer, counter
        spark.createDataFrame([], COMMITS).write.mode("append").parquet(f"{self.folder}/commits")

    def _committed(self) -> dict[str, str]:
        """The attempt that counts for each batch: the first one committed."""
        rows = self.spark.read.schema(COMMITS).parquet(f"{self.folder}/commits").groupBy("batch").agg(
            F.min_by("attempt", F.struct("at", "attempt")).alias("attempt"))
        return {r.batch: r.attempt for r in rows.collect()}

    def _rows(self, table: str, schema: str) -> DataFrame:
        paths = [f"{self.folder}/{table}/{attempt}" for attempt in self._committed().values()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _counted(self, documents: DataFrame) -> DataFrame:
        counted = annotate(documents.select("doc_id", "source", "lang", "text"), "text", "found",
                           [("tokens", pa.int64()), ("characters", pa.int64())], self.counter)
        return counted.select("doc_id", "source", "lang", F.lit(self.tokenizer).alias("tokenizer"),
                              F.lit(1).cast("long").alias("documents"), "found.tokens", "found.characters")

    def apply(self, batch: str, changed: DataFrame | None = None, deleted: DataFrame | None = None) -> bool:
        """Commit a batch of new or revised documents and of deleted ids; false if it is committed already.

        ``changed`` has ``doc_id``, ``text``, ``source`` and ``lang``; ``deleted`` has ``doc_id``.
        A null text has no tokens; null sources and languages are groups of their own.  Documents
        without an id are added but can never be revised.  Of rows that repeat an id in one batch
        one counts.  An id both changed and deleted counts as changed; an unknown deleted id is ignored.
        """
        if batch in self._committed():
            return False
        attempt = uuid.uuid4().hex
        ids = self.spark.createDataFrame([], "doc_id long") if deleted is None else deleted.select("doc_id")
        if changed is not None:
            one = self._counted(changed.where("doc_id is not null"))
            rest = [c for c in one.columns if c != "doc_id"]
            one = one.groupBy("doc_id").agg(F.max(F.struct(*rest)).alias("row")).select("doc_id", "row.*")
            new = one.unionByName(self._counted(changed.where("doc_id is null")))
            ids = ids.union(changed.select("doc_id"))
        before = self._rows("ledger", LEDGER).where(F.col("tokenizer") == self.tokenizer)
        gone = before.join(ids.distinct(), "doc_id", "left_semi").groupBy("doc_id", *KEYS).agg(
            *[(-F.sum(c)).alias(c) for c in SUMS]).where("documents <> 0")
        delta = gone if changed is None else gone.unionByName(new)
        delta.write.parquet(f"{self.folder}/ledger/{attempt}")
        written = self.spark.read.schema(LEDGER).parquet(f"{self.folder}/ledger/{attempt}")
        written.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS]).write.parquet(f"{self.folder}/totals/{attempt}")
        self.spark.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"),
                                   F.current_timestamp().alias("at")).write.mode("append").parquet(f"{self.folder}/commits")
        return self._committed()[batch] == attempt

    def totals(self) -> DataFrame:
        """Documents, tokens and characters of each source, language and tokenizer version."""
        return self._rows("totals", TOTALS).groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS]).where("documents <> 0")
