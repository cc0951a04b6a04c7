"""Test outputs written as a full snapshot on each run."""

import pytest
from pyspark.sql.functions import raise_error

from counterflow.plans.archive import write_by_year
from counterflow.plans.publishing import export_day_documents
from counterflow.sinks.tables import write_and_read_snapshot
from counterflow.storage import VersionedPointer, SnapshotStore
from tests.support import create_readings_df, rows


def test_failed_run_leaves_previous_snapshot_current(spark, tmp_path):
    snapshots = SnapshotStore(spark, f"{tmp_path}/numbers")
    with pytest.raises(FileNotFoundError):
        snapshots.current()
    first_df = write_and_read_snapshot(spark.range(2), str(tmp_path), "numbers")
    with pytest.raises(Exception, match="made-up failure"):
        write_and_read_snapshot(
            first_df.select(raise_error("made-up failure").cast("int").alias("id")),
            str(tmp_path),
            "numbers",
        )
    assert rows(spark.read.parquet(snapshots.current())) == [(0,), (1,)]

    write_and_read_snapshot(first_df.filter("id = 1"), str(tmp_path), "numbers")
    assert rows(spark.read.parquet(snapshots.current())) == [(1,)] and rows(
        first_df
    ) == [(0,), (1,)]


@pytest.mark.parametrize(
    ("write", "name"),
    [(write_by_year, "readings"), (export_day_documents, "documents")],
)
def test_new_snapshot_preserves_existing_files(spark, tmp_path, write, name):
    (tmp_path / name).mkdir()
    (tmp_path / name / "notes.txt").write_text("the owner's")
    first_df = write(create_readings_df(spark, [(1, "2024-01-01", 1)]), str(tmp_path))
    second_df = write(create_readings_df(spark, [(2, "2025-01-01", 2)]), str(tmp_path))
    assert (rows(first_df, "station_id"), rows(second_df, "station_id")) == (
        [(1,)],
        [(2,)],
    )
    assert (tmp_path / name / "notes.txt").read_text() == "the owner's"


def test_snapshot_write_rejects_directory_of_another_table_type(spark, tmp_path):
    pointer = VersionedPointer(spark, f"{tmp_path}/readings/current")
    pointer.replace(["first run"])
    with pytest.raises(FileExistsError):
        write_and_read_snapshot(spark.range(1), str(tmp_path), "readings")
    assert pointer.read() == ["first run"]
