"""Files with malformed headers yield the same records as valid files after header repair."""

import csv
import io

import pytest

from tests.support import assert_same_rows, create_df, collect_sorted_rows
from tillworks.operators import headers
from tillworks.plans import ingest
from tillworks.sources.schemas import CSV_LINES, RETURNS

# Synthetic records; the last two are intentionally malformed.
RECORDS = [
    ["R1", "O1", "2024-01-05", 'said "no", twice', "1.5"],
    ["R2", "", "", " padded ", ""],
    ["R3", "O1", "", "torn", "ten"],
    ["", "O1", "", "torn", "1"],
]


def make_csv_lines(name, records, order=range(5)):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [record[index] for index in order] for record in records
    )
    lines = [*buffer.getvalue().splitlines(), "", "R5,too short", 'R6,"broken,,,']
    return [
        (name, line_no, RETURNS.name, line)
        for line_no, line in enumerate(lines, start=1)
    ]


VALID_FILE = make_csv_lines("intact", [RETURNS.columns, *RECORDS])
REORDERED_COLUMNS_FILE = make_csv_lines(
    "shuffled", [RETURNS.columns, *RECORDS], order=[3, 0, 4, 2, 1]
)
PADDED_HEADER_FILE = make_csv_lines(
    "padded", [[f" {name.title()}" for name in RETURNS.columns], *RECORDS]
)
MISSING_HEADER_FILE = make_csv_lines("headless", RECORDS)
RENAMED_COLUMN_FILE = make_csv_lines(
    "renamed", [["id", *RETURNS.columns[1:]], *RECORDS]
)


def test_valid_unknown_and_unrepairable_files_are_unchanged(spark):
    lines = [
        *VALID_FILE,
        *RENAMED_COLUMN_FILE,
        *MISSING_HEADER_FILE[1:],
        ("stock", 1, "stock", "a,b,c,d,e"),
    ]
    repaired_df = headers.mend_headers(create_df(spark, lines, CSV_LINES))
    expected = [(*line, None) for line in lines]
    assert_same_rows(
        collect_sorted_rows(repaired_df.select(*CSV_LINES.fieldNames(), "repair")),
        expected,
    )


def test_repair_summary_counts_recovered_lines(spark):
    repaired_df = headers.mend_headers(
        create_df(
            spark, VALID_FILE + REORDERED_COLUMNS_FILE + MISSING_HEADER_FILE, CSV_LINES
        )
    )
    assert collect_sorted_rows(headers.repair_summary(repaired_df)) == [
        ("returns", "headless", headers.HEADER_ADDED, 6, 2),
        ("returns", "shuffled", headers.REORDERED, 6, 2),
    ]


def test_only_rejected_files_in_sample_data_are_repaired(spark, medium_shop):
    repairs = ingest.header_repairs(spark, medium_shop).collect()
    rejected = (
        ingest.ingest_file_summary(spark, medium_shop).filter("NOT header_ok").collect()
    )
    assert {row.file_name for row in repairs} <= {row.file_name for row in rejected}
    assert sum(row.recovered_lines for row in repairs) > 0
