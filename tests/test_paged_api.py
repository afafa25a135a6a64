"""The paged-API data source, driven by a transport built in the test."""

import datetime as dt
import json

import pytest

from wattflow.sources.paged_api import paged_source


def make_transport(records_by_respondent):
    # Made-up API responses for the test: newest records first, paged by offset.
    def transport(respondent, offset, length):
        rows = records_by_respondent.get(respondent, [])
        page = rows[offset : offset + length]
        return json.dumps({"response": {"total": str(len(rows)), "data": page}})

    return transport


def record(hour, value):
    return {"period": f"2024-01-05T{hour:02d}", "respondent": "R1", "respondent-name": "Test Grid",
            "fueltype": "NG", "type-name": "Natural Gas", "value": value, "value-units": "megawatthours"}


def test_pages_are_read_in_parallel_and_stop_at_the_end(spark):
    rows = [record(h, str(h * 10)) for h in range(23, -1, -1)]
    rows[3]["value"] = 1.50  # a JSON number keeps its literal text
    rows[4]["value"] = None
    source = paged_source(make_transport({"R1": rows, "R2": []}), name="paged_api_test")
    spark.dataSource.register(source)
    df = (spark.read.format("paged_api_test").option("respondents", "R1,R2")
          .option("page_size", 5).option("max_pages", 10).load())
    got = df.orderBy("page_no", "record_no").collect()
    assert len(got) == 24
    assert [r.page_no for r in got[:6]] == [0, 0, 0, 0, 0, 1]
    assert got[0].period == "2024-01-05T23" and got[0].value == "230"
    assert got[3].value == "1.5" or got[3].value == "1.50"
    assert got[4].value is None


def test_page_cap_limits_rows(spark):
    rows = [record(h % 24, "1") for h in range(40)]
    source = paged_source(make_transport({"R1": rows}), name="paged_api_cap")
    spark.dataSource.register(source)
    df = spark.read.format("paged_api_cap").option("respondents", "R1").option("page_size", 4).option("max_pages", 3).load()
    assert df.count() == 12


def test_bad_body_fails_the_read(spark):
    source = paged_source(lambda r, o, n: '{"error": "rate limited"}', name="paged_api_bad")
    spark.dataSource.register(source)
    df = spark.read.format("paged_api_bad").option("respondents", "R1").option("max_pages", 1).load()
    with pytest.raises(Exception):
        df.collect()


@pytest.fixture
def pushdown(spark):
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    yield
    spark.conf.unset("spark.sql.python.filterPushdown.enabled")


def test_filters_decide_which_pages_are_requested(spark, pushdown, tmp_path):
    # Made-up history: 100 days of 24 hours, newest first, with two periods that are no dates.
    start = dt.datetime(2024, 1, 1)
    rows = [record(0, str(h)) | {"period": (start + dt.timedelta(hours=h)).strftime("%Y-%m-%dT%H")}
            for h in range(2399, -1, -1)]
    rows[40]["period"], rows[1000]["period"] = None, "unknown"
    answer, log = make_transport({"R1": rows, "R2": rows}), str(tmp_path / "requests")

    def transport(respondent, offset, length):
        with open(log, "a") as f:
            f.write(f"{respondent} {offset // length}\n")
        return answer(respondent, offset, length)

    spark.dataSource.register(paged_source(transport, name="paged_api_filters"))
    source = spark.read.format("paged_api_filters").option("respondents", "R1,R2").option(
        "page_size", 24).option("push_filters", True)

    def requested(condition):
        open(log, "w").close()
        got = source.load().where(condition).collect()
        return got, open(log).read().splitlines()

    got, asked = requested("respondent_requested = 'R2' and day between '2024-02-10' and '2024-02-12'")
    assert len(got) == 72 and {r.respondent_requested for r in got} == {"R2"}
    assert len(asked) < 25 and all(a.startswith("R2") for a in asked)
    got, asked = requested("respondent_requested in ('R1') and day = '2024-04-09'")  # the newest day
    assert len(got) == 24 and len(asked) < 15
    got, _ = requested("day < '2024-01-02'")
    assert len(got) == 48
    got, _ = requested("day > '2025-01-01' and respondent_requested = 'R1'")
    assert got == []
    got, _ = requested("period = 'unknown' or day is null")
    assert len(got) == 4
