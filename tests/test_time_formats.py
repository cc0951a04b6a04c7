"""Tests for declared and inferred timestamp formats. All count files are synthetic, and some are deliberately invalid."""

from datetime import datetime
from itertools import product

import pytest
from pyspark.sql.functions import array, col, getbit, lit, when

from counterflow.functions.notations import (
    DATE_FORMATS,
    is_valid_datetime_pattern,
    date_format_mask,
    parse_preferred_timestamp,
    timestamp_for_format,
)
from counterflow.sources.fetching import fetch
from counterflow.sources.loading import read_sources
from tests.support import HEADER, at, collect_notices, rows, create_df


def read(spark, base_dir, files, sources, station_ids_df=None):
    for name, records in files.items():
        (base_dir / name).parent.mkdir(exist_ok=True)
        (base_dir / name).write_text(HEADER + records)
    source_rows = [
        (name, f"{base_dir}/{path}", time_format) for name, path, time_format in sources
    ]
    sources = create_df(
        spark, source_rows, "source_name string, url string, time_format string"
    )
    return read_sources(sources, fetch(sources), station_ids_df, str(base_dir))


def parse_with_each_format(spark, texts):
    """Map each string to its parsed timestamp under each date format, with None where the format does not match."""
    df = create_df(spark, [(text,) for text in texts], "text string").withColumn(
        "bits", date_format_mask(col("text"))
    )
    df = df.withColumn("time", parse_preferred_timestamp(df.text, df.bits))
    timestamp_cols = (
        when(
            getbit("bits", lit(bit_index)) == 1,
            timestamp_for_format(lit(date_format), df.time, df.bits),
        )
        for bit_index, date_format in enumerate(DATE_FORMATS)
    )
    return dict(df.select("text", array(*timestamp_cols)).collect())


@pytest.mark.parametrize(
    "pattern",
    ["dd.MM.yyyy HH:mm", "M/d/yy h:mm:ss a", "yyyyMMddHH", "yyyy-MM-dd'T'HH:mm"],
)
def test_accepts_valid_datetime_patterns(spark, pattern):
    assert is_valid_datetime_pattern(spark, pattern)


@pytest.mark.parametrize(
    "pattern",
    ["DD/MM/YYYY HH:mm:ss", "dd/mm/yyyy", "dd.MM.yyyy hh:mm", "%d.%m.%Y", "'", ""],
)
def test_rejects_invalid_datetime_patterns(spark, pattern):
    assert not is_valid_datetime_pattern(spark, pattern)


def test_parses_string_with_each_format_that_yields_valid_timestamp(spark):
    expected = {
        "2024-03-31T02:30": ["2024-03-31 02:30", None, None, None],
        "3.4.2024": [None, "2024-04-03", None, None],
        "03/04/2024 8:05:09": [
            None,
            None,
            "2024-03-04 08:05:09",
            "2024-04-03 08:05:09",
        ],
        "29/02/2024 00:00": [None, None, None, "2024-02-29"],
    }
    invalid_texts = (
        "29/02/2023",
        "13/13/2024",
        "01.01.2024 24:00",
        "01.01.0000",
        "1/1/24",
        "01.01.2024 ",
        "01x01x2024",
    )
    expected |= dict.fromkeys(invalid_texts, [None] * 4)
    actual = parse_with_each_format(spark, expected)
    assert actual == {
        text: [ts and at(ts) for ts in timestamps]
        for text, timestamps in expected.items()
    }


def test_parsing_matches_strptime_for_every_day_and_month(spark):
    def try_strptime(text, date_pattern):
        try:
            return datetime.strptime(text, f"{date_pattern} %H:%M:%S")
        except ValueError:
            return None

    templates = (
        "{2}-{0:02}-{1}",
        "{0}.{1:02}.{2}",
        "{0}/{1}/{2}",
        "{0:02}/{1:02}/{2}",
        "{0}/{1}.{2}",
    )
    dates = product(range(33), range(33), (2023, 2024))
    texts = [
        f"{template.format(*date)} 02:30:59" for date in dates for template in templates
    ]
    date_patterns = ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d/%m/%Y")
    assert parse_with_each_format(spark, texts) == {
        text: [try_strptime(text, pattern) for pattern in date_patterns]
        for text in texts
    }


def test_infers_date_format_from_all_timestamps_across_source_files(spark, tmp_path):
    files = {
        "dotted": "1,31.03.2024 02:30:00\n1,",
        "open": "1,03/04/2024 08:00",
        # The day-first format can only be inferred from b.csv, whose row belongs to an unrequested counter.
        "european/a.csv": "1,03/04/2024 08:00",
        "european/b.csv": "2,13/04/2024 08:00",
        "untimed": "1,NA",
        "torn/a.csv": "1,13/04/2024 08:00",
        "torn/b.csv": "1,04/13/2024 08:00",
        "garbled": "1,03.04.2024\n1,noon",
    }
    sources = [(name, name, "infer") for name in {name.split("/")[0] for name in files}]
    sources.append(("undeclared", "dotted", None))
    result = read(spark, tmp_path, files, sources, spark.range(1, 2).toDF("station_id"))
    assert rows(
        result.sources, "source_name", "verdict", "date_format", "ambiguous"
    ) == [
        ("dotted", "valid", "dd.MM.yyyy", False),
        ("european", "valid", "dd/MM/yyyy", False),
        ("garbled", "bad_records", None, False),
        ("open", "valid", "MM/dd/yyyy", True),
        ("torn", "mixed_time_formats", None, False),
        ("undeclared", "bad_records", None, False),
        ("untimed", "valid", None, False),
    ]
    assert rows(result.readings(), "source_name", "ts") == [
        ("dotted", None),
        ("dotted", at("2024-03-31 02:30")),
        ("european", at("2024-04-03 08:00")),
        ("open", at("2024-03-04 08:00")),
        ("untimed", None),
    ]
    assert collect_notices(tmp_path, "source_name", topic="Skipped source") == [
        ("garbled",),
        ("torn",),
        ("undeclared",),
    ]
    assert collect_notices(
        tmp_path, "source_name", "fitting", topic="Ambiguous times"
    ) == [("open", ["MM/dd/yyyy", "dd/MM/yyyy"])]


def test_sources_sharing_url_use_own_formats_and_fail_independently(
    spark, spread_out, tmp_path
):
    formats = {
        "us": "MM/dd/yyyy HH:mm",
        "eu": "dd/MM/yyyy HH:mm",
        "typo": "DD/MM/YYYY HH:mm",
    }
    sources = [(name, "a.csv", pattern) for name, pattern in formats.items()]
    readings_df = read(
        spark, tmp_path, {"a.csv": "1,03/04/2024 08:00"}, sources
    ).readings()
    assert rows(readings_df, "ts", "source_name") == [
        (at("2024-03-04 08:00"), "us"),
        (at("2024-04-03 08:00"), "eu"),
    ]
    assert collect_notices(tmp_path, "source_name", "verdict") == [
        ("typo", "bad_time_format")
    ]
