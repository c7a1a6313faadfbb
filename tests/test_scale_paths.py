"""Results stay exact on the plans a large cluster takes: shuffle joins
instead of broadcasts, and skewed partitions split by AQE."""

import pytest
from pyspark.sql import functions as F
from chatkeep.config import SAMPLE_SITE
from chatkeep.oracles import oracle_sql
from chatkeep.plans.maintenance.rules import RULES_BY_NAME
from chatkeep.sources.snapshot import Snapshot
from .test_plans import physical_plan

LARGE_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def large_cluster_plans(spark):
    old = {k: spark.conf.get(k, None) for k in LARGE_CLUSTER_CONF}
    for k, v in LARGE_CLUSTER_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_rows_stay_in_place_when_their_references_hold(large_cluster_plans):
    number = F.col("id")
    posts = large_cluster_plans.range(1000).select(
        number.cast("string").alias("id"), F.when(number % 5 == 0, (number / 5).cast("int").cast("string")).otherwise("").alias("rootid")
    )
    marked = RULES_BY_NAME["orphan_replies"].mark(posts, Snapshot({"posts": posts}), SAMPLE_SITE)
    assert marked.where("_hit").isEmpty()
    assert "Exchange" not in physical_plan(marked)
