import sys

from pyspark.sql.functions import col, lit

from counterflow.functions import clock, counts, labels, numbers, text
from tests.support import at, rows, create_df


def apply_column_function(spark, column_fn, values, data_type="string"):
    df = create_df(spark, list(enumerate(values)), f"place int, value {data_type}")
    return [result for _, result in rows(df.select("place", column_fn(col("value"))))]


def assert_maps(spark, column_fn, cases, data_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, column_fn, cases, data_type)))
        == cases
    )


def test_strip_name_matches_python_for_all_whitespace_characters(spark):
    whitespace = [
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    ]
    padded = [
        f"{pad}a{pad}b{pad}{pad}"
        for pad in [*whitespace, "\u200b", "\ufeff", "\u180e", "\x00"]
    ]
    assert apply_column_function(spark, text.strip_name, padded) == [
        value.strip() for value in padded
    ]


def test_normalize_direction_strips_whitespace_and_replaces_only_null(spark):
    assert_maps(
        spark,
        text.normalize_direction,
        {None: "nan", " ": "", "---": "---", "\tNorth ": "North"},
    )


def test_parse_whole_number(spark):
    cases = {
        "7": 7,
        " +7.0 ": 7,
        "1e2": 100,
        "100e-2": 1,
        "-0.0": 0,
        ".5e1": 5,
        "3.": 3,
        str(2**63 - 1): 2**63 - 1,
    }
    rejected = (
        "7d",
        "7.5",
        "7.00000000000000000000001",
        "1e-40",
        str(2**63),
        "1e99999999999",
        ".",
        "",
        "\t7",
        None,
    )
    assert_maps(spark, numbers.parse_whole_number, cases | dict.fromkeys(rejected))


def test_parse_real_number(spark):
    rejected = dict.fromkeys(("1f", "inf", "NaN", "1e999", "0x1p3", "1,5"))
    assert_maps(
        spark, numbers.parse_real_number, {" 1.25": 1.25, "-2E-1": -0.2, **rejected}
    )


def test_sorted_unique_ids(spark):
    id_arrays = [[10, None, 9, 10], [None], None]
    assert apply_column_function(
        spark, numbers.sorted_unique_ids, id_arrays, "array<bigint>"
    ) == [[9, 10], [], None]


def test_parse_timestamp_is_strict_and_timezone_naive(spark):
    accepted = {
        "2024-03-31T02:30": at("2024-03-31 02:30"),
        "2024-02-29 23:59:59": at("2024-02-29 23:59:59"),
    }
    out_of_range = ("2023-02-29T00:00", "2024-01-01T24:00")
    rejected = (
        *out_of_range,
        "2024-01-01",
        "2024-01-01T00:00Z",
        "2024-01-01T00:00\n",
        "now",
        None,
    )
    assert_maps(spark, clock.parse_timestamp, accepted | dict.fromkeys(rejected))


def test_parse_digit_time(spark):
    out_of_range = (20230231000000, 20230101235960, 99999999999999)
    rejected = dict.fromkeys(
        (*out_of_range, 20230415, 120240101000000, -20240101000000)
    )
    assert_maps(
        spark,
        clock.parse_digit_time,
        {20240331023000: at("2024-03-31 02:30"), **rejected},
        "bigint",
    )


def test_hour_truncation_and_epoch_conversion_ignore_dst(spark):
    timestamps = [
        at("2024-03-31 02:30:15"),
        at("2024-10-27 02:59:59"),
        at("1969-12-31 23:59:59"),
    ]
    assert apply_column_function(spark, clock.hour_of, timestamps, "timestamp_ntz") == [
        ts.replace(minute=0, second=0) for ts in timestamps
    ]
    epoch_seconds = [(ts - at("1970-01-01")).total_seconds() for ts in timestamps]
    assert (
        apply_column_function(spark, clock.to_seconds, timestamps, "timestamp_ntz")
        == epoch_seconds
    )
    assert (
        apply_column_function(
            spark, clock.from_seconds, list(map(int, epoch_seconds)), "bigint"
        )
        == timestamps
    )


def test_zero_fill_replaces_null_and_nan(spark):
    assert apply_column_function(
        spark, counts.zero_fill, [None, float("nan"), -1.0, 2.5], "float"
    ) == [0, 0, -1, 2.5]


def test_format_mapping_line_pads_by_code_point_without_truncating(spark):
    names = ["Ölweg 🚲", "x" * 40]
    lines = apply_column_function(
        spark,
        lambda name: text.format_mapping_line(name, lit("North"), lit([9, 10])),
        names,
    )
    assert lines == [
        name.ljust(35) + " | " + "North".ljust(20) + " → [9, 10]" for name in names
    ]


def test_station_labels_include_object_key(spark):
    keys = apply_column_function(
        spark,
        lambda station_id: labels.station_labels(station_id, lit("web"))["object_key"],
        [1234567],
        "bigint",
    )
    assert keys == ["web/station_1234567.png"]


def test_path_safe_avoids_collisions_hidden_files_and_path_traversal(spark):
    names = [
        "counts_2024-v1.2",
        "../x",
        "a/b",
        "a%2Fb",
        "_x",
        ".x",
        "a*",
        "a b",
        "a+b",
        "Zürich",
        "",
    ]
    names += ["y" * 400, "y" * 401]
    safe_names = apply_column_function(spark, text.path_safe, names)
    assert safe_names[0] == names[0]
    assert len(set(safe_names)) == len(names)
    assert all(
        0 < len(name) < 200 and name[0] not in "._" and not set(name) & set("/*:")
        for name in safe_names
    )
