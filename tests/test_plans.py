"""Test physical plan properties that matter on a cluster."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from counterflow.catalog import discover_queries
from counterflow.workspace import scratch_scope, get_shared_folder, staged
from tests.support import data_dir, get_query_plan


@pytest.fixture
def plan(spark):
    return lambda name: get_query_plan(
        discover_queries()[name](spark, data_dir("sf0.001"))
    )


def n_shuffles(query_plan):
    return len(re.findall(r"^\(\d+\) Exchange", query_plan, re.MULTILINE))


def test_id_filters_are_pushed_down(plan):
    assert re.search(r"PushedFilters: \[.*In\(fk_standort", plan("filter_station_ids"))
    assert re.search(r"PushedFilters: \[.*EqualTo\(fk_standort", plan("filter_station"))


def test_scans_prune_unused_columns(plan):
    assert "ReadSchema: struct<fk_standort:bigint>" in plan("counts_shape")
    assert (
        "struct<fk_standort:bigint,datum:timestamp_ntz,velo_in:float,velo_out:float>"
        in plan("daily_stats")
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("bike_total", 0),
        ("daily_stats", 1),
        ("source_profile", 1),
        ("direction_balance", 1),
        ("approx_total_quantiles", 1),
        ("rolling_daily_mean", 2),
        ("year_to_date_totals", 2),
        ("design_hour_volume", 2),
        ("daily_peak_hour", 2),
        ("unusual_day_shapes", 2),
    ],
)
def test_queries_use_single_scan_expected_shuffles_and_no_python_udfs(
    plan, name, expected
):
    query_plan = plan(name)
    assert n_shuffles(query_plan) == expected
    assert query_plan.count("ReadSchema") == 1
    assert not re.search("Python|Pandas|SinglePartition", query_plan)


@pytest.mark.parametrize("name", ["audit_sample", "top_sites_per_month"])
def test_top_n_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


@pytest.mark.parametrize("name", ["device_double_bookings", "neighbour_correlation"])
def test_pairwise_queries_use_equi_joins(plan, name):
    assert not re.search("Cartesian|NestedLoop", plan(name))


def make_fake_cluster_session(conf, checkpoint_dirs):
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    checkpoint_dirs = []
    assert (
        get_shared_folder(
            make_fake_cluster_session(
                {"spark.checkpoint.dir": "hdfs:///shared"}, checkpoint_dirs
            )
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}, checkpoint_dirs))
    assert checkpoint_dirs == ["hdfs:///shared"]


def test_scratch_scope_removes_only_its_own_staged_tables(spark):
    outer_df = staged(spark.range(1, numPartitions=1))
    with scratch_scope(spark):
        (scoped_file,) = (
            Path(uri.removeprefix("file:")) for uri in staged(outer_df).inputFiles()
        )
        assert scoped_file.exists()
    assert not scoped_file.exists() and outer_df.count() == 1
