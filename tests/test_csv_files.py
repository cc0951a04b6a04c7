"""Tests for reading CSV from string columns and files on disk. All data is synthetic, some deliberately malformed."""

import re

import pytest
from pyspark.sql.functions import col, regexp_extract

from counterflow.session import HUGE_METHOD_LIMIT, temporary_settings
from counterflow.sources import count_files, csv_files, tables
from counterflow.sources.register_files import read_register_files
from tests.support import at, get_query_plan, rows, create_df

HEADER = "FK_STANDORT,DATUM,VELO_IN,VELO_OUT,FUSS_IN,FUSS_OUT"


def create_csv_files(spark, *bodies):
    return csv_files.from_bodies(
        create_df(spark, list(enumerate(bodies)), "file_id int, body string"), "file_id"
    )


def test_columns_are_resolved_by_name_per_file(spark):
    standard_csv = f"{HEADER},OST\n10,2024-03-31T02:15,3,4,,,1\n"
    reordered_csv = (
        '\ufeff\r\n"NOTE, x",FUSS_OUT,FUSS_IN,"VELO_OUT",VELO_IN,DATUM,FK_STANDORT\r\n'
        '\r\n"a,""b""",,"NA",2.5,NaN,,"9"'
    )
    assert rows(
        count_files.read_count_files(
            create_csv_files(spark, standard_csv, reordered_csv)
        )
    ) == [
        (0, 2, 10, at("2024-03-31 02:15"), 3, 4, None, None),
        (1, 4, 9, None, None, 2.5, None, None),
    ]


def test_file_with_malformed_record_is_rejected_and_logged(spark, caplog):
    files = create_csv_files(
        spark, f"{HEADER}\n1\n", f"{HEADER}\n2\n2,,seven\n", "DATUM,VELO_IN\n,1", ""
    )
    assert rows(count_files.read_count_files(files), "station_id") == [(1,)]
    assert (
        '"file_id":1,"verdict":"bad_records"' in caplog.text
        and '"first_bad_line":3' in caplog.text
    )
    assert "FK_STANDORT,VELO_OUT,FUSS_IN,FUSS_OUT" in caplog.text
    assert '"file_id":3,"verdict":"empty"' in caplog.text


def test_very_wide_lines_do_not_fail_job(spark):
    wide_record = f'{HEADER}\n"5",,1,2,3,4' + ',"x"' * 30_000
    long_field = f'{HEADER}\n"' + 'a""' * 30_000 + '"'
    validation_df = count_files.validate(
        create_csv_files(
            spark, wide_record, "a," * 30_000 + "\n" + "," * 30_000, long_field
        )
    )
    assert rows(validation_df, "file_id", "verdict") == [
        (0, "valid"),
        (1, "missing_column"),
        (2, "bad_records"),
    ]


def test_validation_is_independent_of_record_length(spark):
    prefixes = ('"a,b" ', '"a,b"')
    suffixes = ("z", "z" * 30_000)
    bodies = [
        f"N,{HEADER},Z\n{prefix},1,,1,1,1,1,{suffix}"
        for prefix in prefixes
        for suffix in suffixes
    ]
    statuses = [
        status
        for _, status in rows(
            count_files.validate(create_csv_files(spark, *bodies)), "file_id", "verdict"
        )
    ]
    assert statuses == ["bad_records", "bad_records", "valid", "valid"]


def test_wide_file_is_parsed_without_inflating_query_plan(spark):
    narrow_csv = f"{HEADER}\n1,,2"
    wide_csv = "extra," * 2000 + f"{HEADER}\n" + "x," * 2000 + "3,,4"
    readings = count_files.read_count_files(
        create_csv_files(spark, narrow_csv, wide_csv)
    )
    assert rows(readings, "station_id", "bike_in") == [(1, 2), (3, 4)]
    narrow_plan, mixed_plan = (
        get_query_plan(count_files.validate(create_csv_files(spark, narrow_csv, body)))
        for body in (narrow_csv, wide_csv)
    )
    assert len(mixed_plan) < 1.1 * len(narrow_plan)


def test_parser_codegen_stays_within_huge_method_limit(spark):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = get_query_plan(
            count_files.parse_records(create_csv_files(spark, f"{HEADER}\n1"))[1],
            "codegen",
        )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) <= HUGE_METHOD_LIMIT
    )


def test_register_files_are_cleaned_and_invalid_files_logged(spark, caplog):
    valid_csv = 'id1,bezeichnung,richtung_out\n40.0,\u00a0Dock Lane\t,"West "\n7d, NA,NA\n1e2,NULL,---\n'
    entries = read_register_files(
        create_csv_files(spark, valid_csv, "id1,richtung_in\n1,North\n")
    )
    assert rows(
        entries, "line_no", "station_id", "site_name", "direction_out", "status"
    ) == [
        (2, 40, "Dock Lane", "West", None),
        (3, None, "NA", "nan", None),
        (4, 100, None, "---", None),
    ]
    assert '"missing_columns":"bezeichnung,richtung_out"' in caplog.text


@pytest.mark.parametrize("split_bytes", ["128m", "157b"])
def test_from_path_matches_from_bodies_for_any_split_size(
    spark, rough_dir, tmp_path, split_bytes
):
    responses = tables.read_responses(spark, rough_dir).filter(
        ~col("body").isin("", "\ufeff")
    )
    for response_id, body in rows(responses, "response_id", "body"):
        (tmp_path / f"{response_id}.csv").write_bytes(body.encode())
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        actual = csv_files.from_path(spark, str(tmp_path))
    response_id_col = regexp_extract("file_path", r"(\d+)\.csv", 1).cast("bigint")
    actual = actual.keyed_by(
        "response_id", actual.headers.withColumn("response_id", response_id_col)
    )
    expected = csv_files.from_bodies(responses, "response_id")
    assert rows(actual.headers, "response_id", "header") == rows(expected.headers)
    assert rows(actual.records, "response_id", "line_no", "line") == rows(
        expected.records
    )
