"""Streaming merge of landed readings into the current observation table.

Readings are read as a file stream in landing order (oldest files first).
Each micro-batch parses its rows, keeps the usable ones and appends their
winners to the observation store under the micro-batch id.  Progress is
checkpointed by Structured Streaming; a batch replayed after a restart
rewrites its own folder with the same rows, and merging is idempotent, so
no key is lost or counted twice.  Lateness never drops a row: the winner
rule alone decides, so no watermark is needed.

The hourly totals stream refreshes, in the same micro-batch, the totals of
every hour whose observations the batch touched.  For that it reads what
earlier batches stored of these days, so a long backlog is read in a few large
batches: with batches of a fixed size the work would grow with its square.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattflow.operators.observations import usable_readings
from wattflow.streaming.store import ObservationTable

TOTALS_SCHEMA = "respondent string, period timestamp_ntz, total_generation double, fuels bigint, last_fetched_at timestamp_ntz, batch bigint"


#: Fewest files of a micro-batch, and most micro-batches that the files present at the start are read in.
BATCH_FILES = 16
BACKLOG_BATCHES = 4


def reading_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a readings table (a folder of files, or one file).

    Without ``files_per_trigger`` the size of a micro-batch follows the number of files.
    """
    static = spark.read.parquet(path)
    files = static.inputFiles()
    together = files_per_trigger or max(BATCH_FILES, -(-len(files) // BACKLOG_BATCHES))
    reader = spark.readStream.schema(static.schema).option("maxFilesPerTrigger", together)
    folder, name = path.rstrip("/").rsplit("/", 1)
    if len(files) == 1 and files[0].endswith(f"/{name}"):
        # The table is a single file: stream its folder, restricted to that file.
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def input_version(spark: SparkSession, path: str) -> str:
    """The path with its oldest file's name, size and time.

    New files leave it as it is.  Where the table was replaced it changes, so
    state kept under it is never resumed for other data.
    """
    files = spark.read.parquet(path).select("_metadata.file_modification_time", "_metadata.file_path", "_metadata.file_size")
    return f"{path} {files.distinct().orderBy(*files.columns).first()}"


def start_observation_stream(spark: SparkSession, readings: DataFrame, store: ObservationTable, checkpoint: str,
                             totals_path: str | None = None, available_now: bool = True):
    """Starts the merge; with ``totals_path`` also maintains hourly totals."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        usable = usable_readings(batch)
        store.write_batch(usable, batch_id)
        if totals_path:
            hours = usable.select("respondent", "period").distinct().persist()
            # The days a batch touches are few (bounded by the covered span).
            days = [r[0] for r in hours.select(F.to_date("period")).distinct().collect()]
            current = store.read_days(days).join(hours, ["respondent", "period"], "left_semi")
            totals = current.groupBy("respondent", "period").agg(
                F.coalesce(F.sum("value"), F.lit(0.0)).alias("total_generation"),
                F.count(F.lit(1)).alias("fuels"),
                F.max("fetched_at").alias("last_fetched_at"),
            )
            totals.write.mode("overwrite").parquet(f"{totals_path}/batch={batch_id}")
            hours.unpersist()

    w = readings.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """Latest totals per hour: each hour's row from the newest batch that refreshed it."""
    log = spark.read.schema(TOTALS_SCHEMA).parquet(totals_path)
    newest = log.groupBy("respondent", "period").agg(
        F.max_by(F.struct("total_generation", "fuels", "last_fetched_at"), "batch").alias("t")
    )
    return newest.select("respondent", "period", "t.total_generation", "t.fuels", "t.last_fetched_at")


def run_until_caught_up(spark: SparkSession, readings_path: str, out_dir: str) -> DataFrame:
    """Processes every available reading, then returns the current observations."""
    store = ObservationTable(spark, f"{out_dir}/observations")
    q = start_observation_stream(spark, reading_stream(spark, readings_path), store, f"{out_dir}/checkpoint")
    q.awaitTermination()
    return store.read()


def run_totals_until_caught_up(spark: SparkSession, readings_path: str, out_dir: str) -> DataFrame:
    """Processes every available reading, then returns the hourly totals table."""
    store = ObservationTable(spark, f"{out_dir}/observations")
    totals = f"{out_dir}/totals"
    q = start_observation_stream(spark, reading_stream(spark, readings_path), store, f"{out_dir}/checkpoint", totals)
    q.awaitTermination()
    return read_totals(spark, totals)
