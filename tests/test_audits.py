"""Merge audit, approximate statistics and sequence counts against brute force."""

import math

import pandas as pd
import pytest

from wattflow.plans import queries
from tests.compare import duck
from wattflow.plans import oracles


def test_merge_audit_replays_runs_in_order(spark, sf001):
    usable = duck(sf001, oracles._read("current_observations").strip() + "\nSELECT * FROM usable")
    raw = duck(sf001, "SELECT run_id, respondent, fetched_at FROM fuel_readings")
    order = raw.groupby("run_id").fetched_at.min().reset_index().sort_values(["fetched_at", "run_id"])
    current = {}
    want = {}
    by_run = {k: g for k, g in usable.groupby("run_id")}
    for run_id in order.run_id:
        g = by_run.get(run_id)
        ins = upd = same = 0
        if g is not None:
            best = {}
            for r in g.itertuples():
                key = (r.respondent, r.series, r.period)
                v = None if pd.isna(r.value) else float(r.value)
                rank = (r.fetched_at, r.run_id, v is not None, v if v is not None else 0.0, r.fueltype)
                if key not in best or rank > best[key][0]:
                    best[key] = (rank, v)
            for key, (rank, v) in best.items():
                if key not in current:
                    ins += 1
                    current[key] = (rank, v)
                    continue
                before = current[key]
                after = max(before, (rank, v), key=lambda x: x[0])
                if after[1] != before[1]:
                    upd += 1
                else:
                    same += 1
                current[key] = after
        want[run_id] = (ins, upd, same)
    got = {r.run_id: (r.inserted, r.updated, r.unchanged) for r in queries.merge_audit(spark, sf001).collect()}
    assert got == want


def test_earliest_rows(spark, sf001):
    got = queries.earliest_rows(spark, sf001).orderBy("rank").toPandas()
    want = duck(sf001, oracles._read("current_observations").strip()
                + "\nSELECT period, respondent, series, value FROM cleaned ORDER BY 1, 2, 3, 4 LIMIT 5")
    assert list(got["rank"]) == [1, 2, 3, 4, 5]
    assert [tuple(x) for x in got[["respondent", "series", "value"]].itertuples(index=False)] == [
        tuple(x) for x in want[["respondent", "series", "value"]].itertuples(index=False)]
