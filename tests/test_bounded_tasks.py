"""Check that stages that buffer rows in memory scale their partition count with the row count."""

import re

import pytest

from counterflow.catalog import discover_queries
from counterflow.operators import sizing
from counterflow.sources import tables
from tests.support import get_query_plan


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("unusual_day_shapes", 2),
        ("restated_totals_as_of", 1),
        ("weekday_hour_profile", 2),
        ("stuck_counter_runs", 2),
    ],
)
def test_repartitions_before_aggregating_or_sorting(
    spark, rough_dir, monkeypatch, name, n_shuffles
):
    monkeypatch.setattr(
        sizing, "ROWS_PER_TASK", tables.readings(spark, rough_dir).count() // 20
    )
    plan = get_query_plan(discover_queries()[name](spark, rough_dir), "simple")
    partition_counts = [
        int(n) for n in re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan)
    ]
    assert len(partition_counts) == n_shuffles and min(partition_counts) > 10
    assert not re.search("Aggregate|Sort", plan.rpartition("Exchange")[2])
