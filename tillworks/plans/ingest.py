"""Plans that parse raw CSV lines into typed rows, quarantine rejects and publish the result."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.jobs import etl, ingest
from tillworks.operators import headers, validation
from tillworks.sources.schemas import ORDER_ITEMS, ORDERS
from tillworks.sources.tables import Tables
from tillworks.storage.scratch import scratch_path


def ingest_orders_permissive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest orders permissively, nulling invalid values and quarantining lines without a key."""
    path = f"{output_dir or scratch_path(spark, 'ingest')}/rejected_orders"
    return ingest.ingest_feed(
        Tables(spark, data_dir).csv_lines, ORDERS, path, strict=False
    )


def ingest_order_items_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest items, quarantining lines that fail the header, field count, key or cast checks."""
    path = f"{output_dir or scratch_path(spark, 'ingest')}/rejected_order_items"
    return ingest.ingest_feed(
        Tables(spark, data_dir).csv_lines, ORDER_ITEMS, path, strict=True
    )


def ingest_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every invalid line of the four feeds with its file name, raw text and reason."""
    path = f"{output_dir or scratch_path(spark, 'ingest')}/rejected_lines"
    rejected = ingest.quarantine(_validate_csv_lines(spark, data_dir), path)
    return rejected.select("feed", "file_name", "line_text", "reject_reason")


def ingest_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's header validity, accepted line count and reject counts by reason."""
    return validation.file_summary(_validate_csv_lines(spark, data_dir))


def nulled_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each numeric column that permissive parsing converts to null."""
    return ingest.audit_nulled_values(Tables(spark, data_dir).csv_lines)


def header_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which invalid file headers can be repaired and how many lines that would recover."""
    return headers.repair_summary(
        headers.mend_headers(Tables(spark, data_dir).csv_lines)
    )


def csv_drop_etl_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate, clean, enrich and publish a CSV file drop, then read back the enriched table."""
    lines = Tables(spark, data_dir).csv_lines
    return etl.run_drop(lines, output_dir or scratch_path(spark, "drop"))[
        "enriched_orders"
    ]


def _validate_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_strictly(
        validation.check_headers(Tables(spark, data_dir).csv_lines)
    )
