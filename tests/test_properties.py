"""Property-based tests using registers, requests and files generated by Hypothesis."""

import csv
import io

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from counterflow.functions.counts import READING_COLUMNS
from counterflow.functions.text import MISSING_TOKENS
from counterflow.sources import count_files, csv_files, tables
from counterflow.stations import selection
from tests.support import data_dir, rows, create_df

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)

texts = st.sampled_from(["a", "A", " a", "a\xa0", "", "nan", "---"])
entries = st.lists(
    st.tuples(st.none() | st.integers(-2, 12), st.none() | texts, st.none() | texts),
    min_size=20,
)
requests = st.lists(st.tuples(texts, texts), min_size=10)
fields = st.text('a1 ,"\\#\tü', max_size=5) | st.sampled_from(MISSING_TOKENS)


@few_examples
@given(entries, requests)
def test_every_request_is_resolved_or_reported_as_unmatched(spark, entries, sites):
    register_df = tables.clean_register(
        create_df(spark, entries, "id1 bigint, bezeichnung string, richtung_out string")
    )
    requests_df = selection.create_requests_from_pairs(spark, sites)
    cleaned_entries = [
        (station_id, (name.strip(), "nan" if direction is None else direction.strip()))
        for station_id, name, direction in entries
        if name is not None
    ]
    matches = {
        n: {
            station_id
            for station_id, entry_site in cleaned_entries
            if entry_site == site
        }
        for n, site in enumerate(sites, start=1)
    }

    resolved = [(n, sorted(ids - {None})) for n, ids in matches.items() if ids]
    assert (
        rows(
            selection.lookup_stations(register_df, requests_df),
            "request_no",
            "station_ids",
        )
        == resolved
    )
    assert rows(
        selection.find_unmatched_requests(register_df, requests_df), "request_no"
    ) == [(n,) for n in matches if not matches[n]]
    assert rows(selection.get_selected_station_ids(register_df, requests_df)) == sorted(
        {(station_id,) for _, ids in resolved for station_id in ids}
    )


@few_examples
@given(
    st.lists(st.fixed_dictionaries(dict.fromkeys("abc", fields)), min_size=30),
    st.permutations("abc"),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_round_trip(spark, records, column_names, quoting):
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, column_names, quoting=quoting)
    writer.writeheader()
    writer.writerows(records)
    files = csv_files.from_bodies(
        create_df(spark, [(1, buffer.getvalue())], "file_id int, body string"),
        "file_id",
    )
    _, parsed_df = csv_files.bind_columns(files, "abc", required="abc")
    assert rows(parsed_df, "line_no", *"abc") == [
        (
            line_no,
            *(
                None if record[column] in MISSING_TOKENS else record[column]
                for column in "abc"
            ),
        )
        for line_no, record in enumerate(records, start=2)
    ]


def test_parsing_valid_count_files_matches_pandas(spark):
    input_dir = data_dir("sf0.01")
    bodies = dict(rows(tables.read_responses(spark, input_dir), "response_id", "body"))
    readings_pdf = (
        count_files.read_count_files(tables.read_downloaded_files(spark, input_dir))
        .toArrow()
        .to_pandas()
    )
    assert readings_pdf.response_id.nunique() > 10
    for response_id, response_pdf in readings_pdf.sort_values("line_no").groupby(
        "response_id"
    ):
        actual_pdf = response_pdf[list(READING_COLUMNS)].reset_index(drop=True)
        expected_pdf = pd.read_csv(io.BytesIO(bodies[response_id].encode())).rename(
            columns=tables.SOURCE_COLUMN_MAPPING
        )
        pd.testing.assert_frame_equal(
            actual_pdf, expected_pdf[actual_pdf.columns].astype(actual_pdf.dtypes)
        )
