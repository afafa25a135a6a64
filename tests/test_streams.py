"""Streams survive stops and replays and end at the batch results."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from wattflow.operators.observations import usable_readings
from wattflow.plans import oracles
from wattflow.streaming import observations as obs_stream
from wattflow.streaming import quarantine as q_stream
from wattflow.streaming.store import ObservationTable


@pytest.fixture(scope="module")
def landed(sf001):
    """The readings table cut into landing-ordered files, as a landing folder would hold them."""
    table = pq.read_table(f"{sf001}/fuel_readings.parquet")
    folder = tempfile.mkdtemp(prefix="wattflow-landing-")
    chunk = (table.num_rows + 5) // 6
    paths = []
    for i in range(6):
        p = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * chunk, chunk), p)
        paths.append(p)
    return folder, paths


def _staged(paths, upto):
    folder = tempfile.mkdtemp(prefix="wattflow-stage-")
    for p in paths[:upto]:
        os.link(p, f"{folder}/{os.path.basename(p)}")
    return folder


def _drop_last_commit(checkpoint):
    commits = sorted(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    os.unlink(f"{checkpoint}/commits/{commits[-1]}")
    crc = f"{checkpoint}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.unlink(crc)


def test_observation_stream_restart_and_replay(spark, sf001, landed):
    _, paths = landed
    stage = _staged(paths, 3)
    out = tempfile.mkdtemp(prefix="wattflow-stream-")
    store = ObservationTable(spark, f"{out}/observations")
    ckpt = f"{out}/checkpoint"
    obs_stream.start_observation_stream(spark, obs_stream.reading_stream(spark, stage, 1), store, ckpt).awaitTermination()
    for p in paths[3:]:
        os.link(p, f"{stage}/{os.path.basename(p)}")
    obs_stream.start_observation_stream(spark, obs_stream.reading_stream(spark, stage, 1), store, ckpt).awaitTermination()
    _drop_last_commit(ckpt)
    obs_stream.start_observation_stream(spark, obs_stream.reading_stream(spark, stage, 1), store, ckpt).awaitTermination()
    want = duck(sf001, oracles.statement("observation_upsert"))
    assert_same(store.read().toPandas(), want)


def test_totals_stream_matches_batch(spark, sf001, landed):
    _, paths = landed
    stage = _staged(paths, 6)
    out = tempfile.mkdtemp(prefix="wattflow-totals-")
    store = ObservationTable(spark, f"{out}/observations")
    obs_stream.start_observation_stream(
        spark, obs_stream.reading_stream(spark, stage, 2), store, f"{out}/checkpoint", f"{out}/totals"
    ).awaitTermination()
    want = duck(sf001, oracles.statement("stream_period_totals"))
    assert_same(obs_stream.read_totals(spark, f"{out}/totals").toPandas(), want)


def test_long_backlog_is_read_in_few_batches(spark, sf001):
    table = pq.read_table(f"{sf001}/fuel_readings.parquet").slice(0, 240)
    stage, out = tempfile.mkdtemp(prefix="wattflow-backlog-"), tempfile.mkdtemp(prefix="wattflow-backlog-out-")
    for i in range(80):
        pq.write_table(table.slice(i * 3, 3), f"{stage}/part-{i:03d}.parquet")
    got = obs_stream.run_totals_until_caught_up(spark, stage, out)
    assert len([f for f in os.listdir(f"{out}/totals") if f.startswith("batch=")]) == 4
    whole = ObservationTable(spark, f"{out}/whole")
    whole.merge(usable_readings(spark.read.parquet(stage)))
    want = whole.read().groupBy("respondent", "period").agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("total_generation"))
    assert_same(got.select("respondent", "period", "total_generation").toPandas(), want.toPandas())


def test_quarantine_stream_replay_does_not_repeat(spark, sf001, landed):
    _, paths = landed
    stage = _staged(paths, 6)
    out = tempfile.mkdtemp(prefix="wattflow-q-")
    resp = spark.read.parquet(f"{sf001}/respondents.parquet")
    fuels = spark.read.parquet(f"{sf001}/fuel_types.parquet")
    q_stream.start_quarantine_stream(obs_stream.reading_stream(spark, stage, 2), resp, fuels, out).awaitTermination()
    _drop_last_commit(f"{out}/checkpoint")
    q_stream.start_quarantine_stream(obs_stream.reading_stream(spark, stage, 2), resp, fuels, out).awaitTermination()
    got = q_stream.read_quarantine(spark, out, None).toPandas()
    want = duck(sf001, oracles.statement("reading_quarantine"))
    assert_same(got, want)
    accepted = ObservationTable(spark, f"{out}/observations").read().count()
    assert accepted > 0
