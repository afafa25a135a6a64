"""Results do not depend on input row order or partitioning."""

from pyspark.sql import functions as F

from tests.compare import assert_same
from wattflow import tables
from wattflow.operators import observations


def test_upsert_ignores_order_and_partitions(spark, odd):
    raw = tables.read_readings(spark, odd)
    a = observations.current_observations(raw).toPandas()
    shuffled = raw.repartition(7).orderBy(F.rand(11))
    b = observations.current_observations(shuffled.coalesce(3)).toPandas()
    assert_same(b, a)
