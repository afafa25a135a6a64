"""The current observation table as an append-only log of winning readings.

Choosing the current reading of a key is a maximum over a preference order
(latest fetch, then run id, then value), so merging is idempotent,
commutative and associative: merging the same readings twice, or in another
order, gives the same table.  The store exploits that:

* every merge appends the candidate winners of its input as one batch folder
  (``changes/batch=<id>``, partitioned by the day of the period), written
  with overwrite so a replayed batch replaces its own folder instead of
  adding rows;
* the table is the per-key maximum over all batch folders, which Spark
  computes with a map-side combined aggregation;
* ``snapshot`` starts a new store from the current table when the log grows long.

Only the rows a batch changes are written, never the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattflow.operators.observations import KEY, OBSERVATION_COLUMNS, merge_winners

OBSERVATION_SCHEMA = (
    "respondent string, series string, period timestamp_ntz, value double, "
    "fueltype string, run_id bigint, fetched_at timestamp_ntz"
)


class ObservationTable:
    """Current observations kept under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def changes(self) -> str:
        return f"{self.path}/changes"

    def _batches(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(OBSERVATION_SCHEMA + ", batch bigint, day date").parquet(self.changes)
        except Exception as err:  # an empty store has no folder yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def write_batch(self, readings: DataFrame, batch: int) -> None:
        """Appends the winners among ``readings`` (typed, usable rows) as batch ``batch``."""
        # Dealt by day before they are merged, readings are shuffled and sorted once, and each day becomes one file.
        by_day = readings.select(*OBSERVATION_COLUMNS, F.to_date("period").alias("day")).repartition("day")
        merge_winners(by_day, "day").write.mode("overwrite").partitionBy("day").parquet(f"{self.changes}/batch={batch}")

    def merge(self, readings: DataFrame, batch: int | None = None) -> None:
        """Merges typed usable readings; rerunning with the same input changes nothing."""
        if batch is None:
            log = self._batches()
            batch = 0 if log is None else (log.agg(F.max("batch")).first()[0] or 0) + 1
        self.write_batch(readings, batch)

    def read(self) -> DataFrame:
        """The current table: one row per key, the preferred reading."""
        log = self._batches()
        if log is None:
            return self.spark.createDataFrame([], OBSERVATION_SCHEMA)
        return merge_winners(log.select(*OBSERVATION_COLUMNS)).select(*OBSERVATION_COLUMNS)

    def read_days(self, days: list) -> DataFrame:
        """Current rows whose period falls on one of ``days``; other days' files are not read."""
        log = self._batches()
        if log is None or not days:
            return self.spark.createDataFrame([], OBSERVATION_SCHEMA)
        hit = log.where(F.col("day").isin(days))
        return merge_winners(hit.select(*OBSERVATION_COLUMNS)).select(*OBSERVATION_COLUMNS)

    def snapshot(self, path: str) -> ObservationTable:
        """A new store at ``path`` whose only batch is the current table.

        This store stays as it is, so streams that write to it and readers of
        earlier results go on undisturbed.
        """
        fresh = ObservationTable(self.spark, path)
        fresh.write_batch(self.read(), 0)
        return fresh
