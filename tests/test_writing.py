"""Tests for partitioned writes that do not sort their input."""

import pytest
from pyspark.sql import DataFrameWriter

from counterflow.plans.archive import write_by_year
from counterflow.sinks import writing
from counterflow.sinks.delivery_store import DeliveryStore
from tests.support import get_query_plan, create_readings_df

SETTINGS = (
    "spark.sql.maxConcurrentOutputFileWriters",
    "spark.sql.files.maxPartitionBytes",
)


@pytest.fixture
def readings(spark):
    return create_readings_df(
        spark, [(n % 5, f"202{n % 3}-01-01", n) for n in range(20)]
    )


@pytest.fixture
def writes(spark, monkeypatch):
    """Record whether each Parquet write shuffles, along with its concurrent writer limit and split size in bytes."""
    recorded_writes = []
    original_write = DataFrameWriter.parquet
    original_settings = list(map(spark.conf.get, SETTINGS))

    def spy(writer, path):
        recorded_writes.append(
            ("Exchange" in get_query_plan(writer._df), *map(spark.conf.get, SETTINGS))
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy)
    yield recorded_writes
    assert list(map(spark.conf.get, SETTINGS)) == original_settings


def test_append_partitions_by_delivery_without_shuffle(
    spark, readings, writes, tmp_path
):
    DeliveryStore(spark, str(tmp_path), readings.schema.toDDL()).append(readings, "ts")
    assert writes[0] == (
        False,
        str(writing.MAX_OPEN_PARQUET_FILES),
        str(writing.SPLIT_BYTES),
    )
    assert len(list(tmp_path.glob("run=*/delivery=*"))) == 3


def test_compaction_reads_small_splits(spark, readings, writes, tmp_path):
    store = DeliveryStore(spark, str(tmp_path), readings.schema.toDDL())
    store.append(readings)
    writes.clear()
    store.compact(4)
    assert writes[0] == (True, "0", str(writing.SPLIT_BYTES))


def test_write_by_year_does_not_sort(readings, writes, tmp_path):
    assert write_by_year(readings, str(tmp_path)).count() == 20
    assert writes == [
        (False, str(writing.MAX_OPEN_PARQUET_FILES), str(writing.SPLIT_BYTES))
    ]
