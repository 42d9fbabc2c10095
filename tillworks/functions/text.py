"""Text normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_case(text: Column | str) -> Column:
    """Lowercase text using Unicode rules; plain ``lower`` depends on the JVM locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def loose_text(text: Column | str) -> Column:
    """Trim and lowercase text so comparisons ignore case and surrounding spaces."""
    return lower_case(F.trim(text))


def normalize_email(column: str) -> Column:
    """Trim and lowercase an email address for comparison, or return null if it has no ``@``."""
    return F.when(F.col(column).contains("@"), loose_text(column))
