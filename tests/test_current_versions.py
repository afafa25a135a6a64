"""Publishing, repairing and refreshing from fetched records, against SQL over the same records."""

import duckdb
import pandas as pd
import pytest
from tests.conftest import data_root
from tests.test_pages import accepted_answers, load, record_rows
from wattflow.operators.windows import DIFF_LAGS, LAGS, ROLLING_WINDOWS
from wattflow.plans import etl, oracles, queries, refresh

FIELDS = ["period", "respondent", "fueltype", "type_name", "value", "run_id", "fetched_at"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return f"{data_root()}/{request.param}"


def fetched(base, only_complete):
    """Records of the unlanded runs, read page by page in plain Python."""
    runs, pages = load(base, "fetch_runs"), load(base, "api_pages")
    runs = runs[~runs.landed]
    answers = accepted_answers(pages[pages.run_id.isin(runs.run_id)], runs)
    complete = {run for (run, _), (_, _, last) in answers.items() if last}
    rows = [(run, at, *r[1:]) for (run, _), (at, data, _) in answers.items() if run in complete or not only_complete
            for r in record_rows(data)]
    return pd.DataFrame(rows, columns=["run_id", "fetched_at", "period", "respondent", "fueltype", "type_name", "value"])[FIELDS]


def connect(base, records):
    con = duckdb.connect()
    con.register("records", records)
    names = ", ".join(FIELDS)
    con.execute(f"CREATE TABLE landed AS SELECT {names} FROM read_parquet('{base}/fuel_readings.parquet')")
    con.execute("CREATE TABLE fetched AS SELECT * FROM landed WHERE false")
    con.execute("INSERT INTO fetched SELECT * FROM records")
    return con


def current(con, source, into):
    """The merge rule over the readings of ``source``, by the reference statement."""
    con.execute(f"CREATE OR REPLACE VIEW fuel_readings AS {source}")
    con.execute(f"CREATE TABLE {into} AS {oracles.statement('observation_upsert')}")


def test_readers_keep_the_last_complete_version(spark, sf001, tmp_path, monkeypatch):
    read = spark.read.parquet
    pages, runs = read(f"{sf001}/api_pages.parquet"), read(f"{sf001}/fetch_runs.parquet")
    root = str(tmp_path / "etl")
    assert etl.current_run(spark, root) is None
    first = etl.run_etl(spark, pages, runs, root)
    rows = read(first["model_ready"]).count()

    def stop(*args, **options):
        raise RuntimeError("stopped for the test")

    for step in ("unparsable_pages", "clean_readings", "write_csv"):  # stops after each of the writes
        with monkeypatch.context() as patched:
            patched.setattr(etl, step, stop)
            with pytest.raises(RuntimeError):
                etl.run_etl(spark, pages, runs, root)
        assert etl.current_run(spark, root) == first
    again = etl.run_etl(spark, pages, runs, root)
    assert etl.current_run(spark, root) == again != first
    assert read(again["model_ready"]).count() == rows > 0


def features_sql(table):
    """Model columns of ``table`` by one plain window each."""
    series = "PARTITION BY respondent, series ORDER BY period"
    columns = [f"lag(value, {k}) OVER (w) AS value_lag_{k}" for k in LAGS]
    for n in ROLLING_WINDOWS:
        frame = f"({series} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
        columns += [f"CASE WHEN count(value) OVER {frame} = {n} THEN {f}(value) OVER {frame} END AS value_rolling_{name}_{n}"
                    for name, f in (("mean", "avg"), ("std", "stddev_samp"), ("min", "min"), ("max", "max"))]
    columns += [f"value - lag(value, {k}) OVER (w) AS value_diff_{k}" for k in DIFF_LAGS]
    return f"SELECT *, {', '.join(columns)} FROM {table} WINDOW w AS ({series})"


def readings(spark, rows):
    return spark.createDataFrame(rows, "period string, respondent string, fueltype string, type_name string, value string, "
                                       "run_id long, fetched_at timestamp_ntz")


def test_refresh_reads_back_as_far_as_the_longest_lag(spark, tmp_path):
    import datetime as dt
    start, at = dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1)
    # One row every five hours, so that the longest lag reaches back over more than one month.
    old = [(f"{start + dt.timedelta(hours=5 * i)}", r, "NG", "Gas", str(i % 97), 1, at) for i in range(1500) for r in ("A", None)]
    fresh = [(f"{start + dt.timedelta(hours=5 * i)}", None, "NG", "Gas", "7", 2, at) for i in (1400, 1501)]
    root = str(tmp_path / "history")
    folder = refresh.fit_history(spark, readings(spark, old), root)
    new = refresh.usable_readings(readings(spark, fresh))
    span = refresh.reached_months(new, spark.read.parquet(f"{folder}/month_rows")).collect()
    assert [(r.respondent, str(r.since), str(r.until)) for r in span] == [(None, "2023-08-01", "2023-11-01")]
    refresh.refresh_features(spark, new, root, str(tmp_path / "out"))
    rows = {str(r.period): r for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert len(rows) == 2 and all(r.value_lag_168 is not None and r.value_rolling_mean_168 is not None for r in rows.values())


def test_refresh_of_an_empty_history_and_missing_columns(spark, tmp_path):
    import datetime as dt
    root = str(tmp_path / "history")
    refresh.fit_history(spark, readings(spark, []), root)
    new = refresh.usable_readings(readings(spark, [("2024-01-01T00", "A", "NG", "Gas", "7", 2, dt.datetime(2024, 1, 2))]))
    refresh.refresh_features(spark, new, root, str(tmp_path / "out"))
    row, = spark.read.parquet(str(tmp_path / "out")).collect()
    assert row.value is None and row.hour == 0 and row.hour_cos is None
    with pytest.raises(ValueError, match=r"readings\.value.*pages\.body"):
        refresh.check_inputs(readings=readings(spark, []).drop("value"),
                             pages=spark.createDataFrame([], "page_id long, run_id long, page_no int, fetched_at string, http_status int"))
