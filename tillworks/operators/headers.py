"""Repair CSV files that would be rejected for an invalid header, so they need not be resent.

Two cases can be repaired. If the header has the expected columns in a different order or spelling,
it is used to reorder the fields. If the first line has the expected field count but no column
names, it is treated as data and the file is assumed to be in schema order. That is a heuristic, so
repair is opt-in for every job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.csv_fields import split_fields
from tillworks.functions.text import loose_text, lower_case
from tillworks.operators.cleaning import drop_nulls
from tillworks.operators.joins import broadcast_if_small, splittable_join
from tillworks.operators.validation import REASON, check_strictly, for_own_feed
from tillworks.sources.schemas import FEEDS
from tillworks.storage.scratch import materialize

REORDERED = "columns_reordered"
HEADER_ADDED = "header_added"
_FILE_KEYS = ["feed", "file_name"]


def mend_headers(lines: DataFrame) -> DataFrame:
    """Return all lines with repairs applied, each tagged with its file's ``repair`` or null.

    An inserted header becomes line 1, so the file's other line numbers increase by one.
    """
    text = F.col("line_text")
    line_no = F.col("line_no")
    repair = F.col("repair")
    fields = F.when(repair == REORDERED, split_fields(text))
    reordered_fields = F.transform(
        "places", lambda position: F.element_at("fields", position)
    )
    requoted = F.concat(F.lit('"'), F.array_join(reordered_fields, '","'), F.lit('"'))
    record = F.when(
        F.array_size("fields") == F.array_size("places"), requoted
    ).otherwise(text)

    def build_line(number: Column, content: Column) -> Column:
        return F.struct(number.alias("line_no"), content.alias("line_text"))

    header_line = build_line(line_no, F.col("header"))
    current_line = build_line(
        line_no + repair.eqNullSafe(HEADER_ADDED).cast("int"), record
    )
    replacements = (
        F.when(repair.isNull() | (line_no != 1), F.array(current_line))
        .when(repair == REORDERED, F.array(header_line))
        .otherwise(F.array(header_line, current_line))
    )
    repairs = broadcast_if_small(materialize(_find_repairs(lines)))
    return (
        splittable_join(lines, repairs, _FILE_KEYS, "left")
        .withColumn("fields", fields)
        .select(*_FILE_KEYS, F.inline(replacements), "repair")
    )


def repair_summary(repaired_lines: DataFrame) -> DataFrame:
    """Count data lines, and those that pass strict validation, per file `mend_headers` repaired."""
    validated = check_strictly(
        drop_nulls(repaired_lines, "repair").withColumn("header_ok", F.lit(True))
    )
    return validated.groupBy(*_FILE_KEYS, "repair").agg(
        F.count_if("is_data").alias("data_lines"),
        F.count_if(F.col("is_data") & F.col(REASON).isNull()).alias("recovered_lines"),
    )


def _find_repairs(lines: DataFrame) -> DataFrame:
    """Return each repairable file's ``repair``, expected ``header`` and source column positions."""
    first_lines = lines.filter(F.col("line_no") == 1).withColumns(
        {
            "wanted": for_own_feed(FEEDS, lambda feed: F.lit(feed.columns)),
            "found": F.transform(split_fields(F.col("line_text")), loose_text),
        }
    )
    expected_header = F.array_join("wanted", ",")
    has_all_columns = F.sort_array("found") == F.sort_array("wanted")
    field_count_matches = F.array_size("found") == F.array_size("wanted")
    repair = F.when(
        has_all_columns & (lower_case("line_text") != expected_header), REORDERED
    ).when(field_count_matches & ~F.arrays_overlap("found", "wanted"), HEADER_ADDED)
    positions = F.transform(
        "wanted", lambda name: F.array_position("found", name).cast("int")
    )
    return first_lines.filter(repair.isNotNull()).select(
        *_FILE_KEYS,
        repair.alias("repair"),
        expected_header.alias("header"),
        positions.alias("places")
    )
