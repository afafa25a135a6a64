"""Streaming validation: rejected readings to quarantine, accepted ones merged.

Each micro-batch is checked against the respondent and fuel catalogs
(stream-static joins).  Rejected rows, repeats included, are written to
``quarantine/batch=<id>``; accepted rows are merged into the observation
store under the same id.  Both writes overwrite the batch's own folder, so
a batch replayed after a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattflow.operators.observations import usable_readings
from wattflow.operators.quality import with_reason
from wattflow.streaming.observations import reading_stream
from wattflow.streaming.store import ObservationTable


def start_quarantine_stream(readings: DataFrame, respondents: DataFrame, fuel_types: DataFrame, out_dir: str,
                            available_now: bool = True):
    store = ObservationTable(readings.sparkSession, f"{out_dir}/observations")
    quarantine = f"{out_dir}/quarantine"
    cols = readings.columns

    def route(batch: DataFrame, batch_id: int) -> None:
        checked = with_reason(batch, respondents, fuel_types).persist()
        checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        store.write_batch(usable_readings(checked.where(F.col("reason").isNull()).select(*cols)), batch_id)
        checked.unpersist()

    w = readings.writeStream.foreachBatch(route).option("checkpointLocation", f"{out_dir}/checkpoint")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_quarantine(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    try:
        return spark.read.parquet(f"{out_dir}/quarantine").drop("batch")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def run_until_caught_up(spark: SparkSession, readings_path: str, respondents: DataFrame, fuel_types: DataFrame,
                        out_dir: str) -> DataFrame:
    stream = reading_stream(spark, readings_path)
    q = start_quarantine_stream(stream, respondents, fuel_types, out_dir)
    q.awaitTermination()
    schema = stream.schema.add("reason", "string")
    return read_quarantine(spark, out_dir, schema)
