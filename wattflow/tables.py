"""Access to the data set's tables.

A data set is a folder holding one Parquet table per name
(``<base>/<name>.parquet``, a file or a folder of files).  Readers select
columns by name, so Catalyst prunes unread columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS_COLUMNS = (
    "period", "respondent", "respondent_name", "fueltype", "type_name",
    "value", "value_units", "run_id", "fetched_at",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of the data set."""
    return spark.read.parquet(table_path(base_dir, name))


def read_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw zone: one row per landed API record, all text but run and time."""
    return read_table(spark, base_dir, "fuel_readings").select(*READINGS_COLUMNS)
