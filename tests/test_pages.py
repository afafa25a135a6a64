"""Stored-page queries against a plain-Python reading of the same pages."""

import json

import pandas as pd
import pytest

from wattflow.plans import queries


def load(base, name):
    return pd.read_parquet(f"{base}/{name}.parquet")


def parse(body):
    if body is None:
        return None
    try:
        doc = json.loads(body, parse_float=str, parse_int=str)
    except ValueError:
        return None
    data = doc.get("response", {}).get("data") if isinstance(doc, dict) and isinstance(doc.get("response"), dict) else None
    return doc if isinstance(data, list) else None


def record_rows(data):
    out = []
    for i, r in enumerate(data):
        v = r.get("value")
        out.append((i, r.get("period"), r.get("respondent"), r.get("fueltype"), r.get("type-name"), None if v is None else str(v)))
    return out


def accepted(pages, runs):
    return {k: data for k, (_, data, _) in accepted_answers(pages, runs).items()}


def accepted_answers(pages, runs):
    """Time and records of each accepted page, and whether it ends a complete reading."""
    good = {}
    for p in pages.itertuples():
        doc = parse(p.body) if p.http_status == 200 else None
        if doc is None:
            continue
        k = (p.run_id, p.page_no)
        if k not in good or (p.fetched_at, p.page_id) > (good[k][0], good[k][1]):
            good[k] = (p.fetched_at, p.page_id, doc["response"]["data"])
    meta = runs.set_index("run_id")
    out = {}
    for run_id in pages.run_id.unique():
        size, cap = int(meta.loc[run_id, "page_size"]), int(meta.loc[run_id, "max_pages"])
        n = 0
        while n < cap and (run_id, n) in good:
            data = good[(run_id, n)][2]
            out[(run_id, n)] = (good[(run_id, n)][0], data, len(data) < size or n == cap - 1)
            n += 1
            if len(data) < size:
                break
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def test_etl_run_publishes_cleaned_records(spark, base):
    pages, runs = load(base, "api_pages"), load(base, "fetch_runs")
    todo = set(runs.loc[~runs.landed, "run_id"])
    n = sum(1 for (run_id, _), data in accepted(pages[pages.run_id.isin(todo)], runs).items() for _ in data)
    out = queries.etl_run(spark, base)
    assert out.columns[-1] == "run_id" and len(out.columns) == 21
    got = out.count()
    assert 0 < got <= n
    again = queries.etl_run(spark, base)
    assert again.count() == got
