"""Data skew tests: a duplicate group or source with half of all rows is split across tasks."""

from __future__ import annotations

import pytest

from playmart.llm.exact_dedup import find_duplicate_groups
from playmart.llm.mixing import assign_cyclic_weights, plan_mix
from playmart.llm.simhash import find_near_duplicate_groups
from tests.support import get_executed_plan
from tests.test_scaling import SIMULATED_LARGE_DATA_CONF

NUM_ROWS = 20_000

# Spark splits skewed partitions by map task, so small intermediate files must not share a task.
# Identical rows compress well, so their partition only counts as skewed with many partitions.
MANY_TASKS_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.files.maxPartitionBytes": "1m",
}


@pytest.fixture
def docs(spark, settings):
    settings(SIMULATED_LARGE_DATA_CONF | MANY_TASKS_SETTINGS)
    return spark.range(0, NUM_ROWS, 1, 8).selectExpr(
        "id AS doc_id",
        "if(id % 2 = 0, 'copied', sha1(string(id))) AS text",
        "if(id % 2 = 0, 'hot', string(id % 1024)) AS source",
    )


def test_splits_skewed_exact_duplicate_group(docs):
    groups = find_duplicate_groups(docs)
    assert sum(row.keep_id == 0 for row in groups.collect()) == NUM_ROWS // 2
    assert "skew=true" in get_executed_plan(groups)


def test_splits_skewed_near_duplicate_group(docs):
    groups = find_near_duplicate_groups(docs)
    assert sum(row.component_id == 0 for row in groups.collect()) == NUM_ROWS // 2
    assert "skew=true" in get_executed_plan(groups)


def test_splits_skewed_source(docs):
    allocations = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1))).taken()
    assert (
        sum(row.source_size == NUM_ROWS // 2 for row in allocations.collect())
        == NUM_ROWS // 2
    )
    assert "skew=true" in get_executed_plan(allocations)
