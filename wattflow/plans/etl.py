"""The ETL run: stored pages of unlanded fetch runs to published tables.

1. Page through each unlanded run's stored responses (the pager's rules) and
   land the decoded raw records in the raw zone; unparsable bodies go to a
   quarantine folder.
2. Read the raw zone back, clean it exactly as the cleaning job does, keeping
   the run id.
3. Publish the cleaned rows twice: the processed table (headed CSV) and the
   identical model-ready table (Parquet).

All outputs share one run stamp derived from the input (the newest response
time).  They go to a folder of their own, and a commit record names it once
all are complete.  Readers follow the newest record: a run that stops leaves
them on the run before, and running it again gives one copy of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattflow.plans.clean import clean_readings, with_calendar
from wattflow.sources import versions
from wattflow.sources.files import write_csv
from wattflow.sources.pages import page_ingest, unparsable_pages


def unlanded(pages: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    todo = runs.where(~F.col("landed"))
    return pages.join(todo.select("run_id"), "run_id", "left_semi"), todo


def run_stamp(pages: DataFrame) -> str:
    newest = pages.agg(F.max("fetched_at").alias("t")).first()["t"]
    return newest.strftime("%Y%m%d_%H%M%S") if newest else "empty"


def landed_records(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Raw records of unlanded runs in the raw zone's column names."""
    p, todo = unlanded(pages, runs)
    rec = page_ingest(p, todo)
    return rec.select("period", "respondent", "fueltype", "type_name", "value", "run_id", "page_no", "record_no")


def run_etl(spark: SparkSession, pages: DataFrame, runs: DataFrame, base_dir: str) -> dict:
    """Lands, cleans and publishes; returns the run's stamp and output paths."""
    p, _ = unlanded(pages, runs)
    stamp = run_stamp(p)
    folder = versions.new_folder(base_dir)
    paths = output_paths(folder, stamp)
    landed_records(pages, runs).write.parquet(paths["raw"])
    unparsable_pages(p).write.parquet(paths["quarantine"])
    cleaned = clean_readings(spark.read.parquet(paths["raw"]), keep=("run_id",))
    cleaned.write.parquet(paths["model_ready"])
    # Only the fields are sorted; the calendar columns follow from the period.
    fields = spark.read.parquet(paths["model_ready"]).select("respondent", "period", "series", "value", "run_id")
    write_csv(with_calendar(fields.orderBy("period"), keep=("run_id",)), paths["processed"])
    versions.commit(spark, base_dir, folder, stamp)
    return paths


def output_paths(folder: str, stamp: str) -> dict:
    names = ("raw", "quarantine", "processed", "model_ready")
    return {"stamp": stamp, **{name: f"{folder}/{name}/run_{stamp}" for name in names}}


def current_run(spark: SparkSession, base_dir: str) -> dict | None:
    """Stamp and output paths of the newest complete run under ``base_dir``, or None."""
    newest = versions.commits(spark, base_dir).orderBy(F.col("version").desc()).first()
    return output_paths(newest["folder"], newest["stamp"]) if newest else None
