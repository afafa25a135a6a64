"""The cleaning job: raw zone to the cleaned, calendar-enriched table.

Keeps period, fuel and value, drops rows with any of them unusable, adds the
cleaner's calendar columns (weekend from Friday) and writes headed CSV sorted
by period.  Rows and columns before and after are recorded beside the table.
The only shuffle is the global sort, which Spark range-partitions; it moves the
parsed fields alone, and the calendar columns are computed after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType, TimestampNTZType

from wattflow.functions.calendar import CALENDAR_COLUMNS, calendar_columns
from wattflow.functions.parsing import coerce_value, parse_period, parse_series
from wattflow.sources.files import read_csv, require_columns, write_csv, write_json_row

CLEANER_WEEKEND_START = 4
REQUIRED = ("period", "type_name", "value")

_INT = {"hour", "day_of_week", "day_of_month", "month", "quarter", "year", "is_weekend", "is_business_hour", "is_peak_hour"}

CLEANED_SCHEMA = StructType(
    [
        StructField("respondent", StringType()),
        StructField("period", TimestampNTZType()),
        StructField("series", StringType()),
        StructField("value", DoubleType()),
    ]
    + [
        StructField(c, IntegerType() if c in _INT else StringType() if c == "season" else DoubleType())
        for c in CALENDAR_COLUMNS
    ]
)


def parsed_readings(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Usable rows with respondent, period, series and value, and the columns that ``keep`` names."""
    require_columns(raw, REQUIRED)
    return raw.select(
        "respondent",
        parse_period("period").alias("period"),
        parse_series("type_name").alias("series"),
        coerce_value("value").alias("value"),
        *keep,
    ).dropna(subset=["period", "series", "value"])


def with_calendar(parsed: DataFrame, weekend_start: int = CLEANER_WEEKEND_START, keep: tuple[str, ...] = ()) -> DataFrame:
    """The cleaned table's columns, in order, from rows of ``parsed_readings``."""
    return parsed.select("respondent", "period", "series", "value", *calendar_columns("period", weekend_start), *keep)


def clean_readings(raw: DataFrame, weekend_start: int = CLEANER_WEEKEND_START, keep: tuple[str, ...] = ()) -> DataFrame:
    """Usable rows with respondent, period, series, value and calendar columns.

    Repeated rows all stay; nothing is deduplicated.  ``keep`` names extra
    input columns to carry to the end of the row.
    """
    return with_calendar(parsed_readings(raw, keep), weekend_start, keep)


def run_clean_job(spark: SparkSession, raw: DataFrame, out_dir: str) -> dict:
    """Writes the cleaned CSV (sorted by period) and its audit; returns their paths.

    The cleaned row count is observed above the global sort while the table
    is written (the sort's sampling pass runs below it), and the raw count
    comes from Parquet metadata, so the audit costs no extra pass.
    """
    after = Observation("rows_after")
    ordered = parsed_readings(raw).orderBy("period").observe(after, F.count(F.lit(1)).alias("rows"))
    cleaned = with_calendar(ordered)
    table = write_csv(cleaned, f"{out_dir}/cleaned")
    audit = spark.createDataFrame(
        [(raw.count(), len(raw.columns), after.get["rows"], len(cleaned.columns))],
        "rows_before long, columns_before int, rows_after long, columns_after int",
    )
    write_json_row(audit, f"{out_dir}/audit")
    return {"table": table, "audit": f"{out_dir}/audit"}


def read_cleaned(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, CLEANED_SCHEMA)
