"""Date string parsing and normalisation.

The sources mix ``yyyy-MM-dd`` with ``dd/MM/yyyy``. Validating with a regex and then casting, rather
than parsing with a datetime pattern, gives the same result under every time zone, ANSI mode and
parser policy.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two supported formats. Year 0000 is excluded because it is not a valid calendar year.
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_FIRST_DATE_PATTERN = r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"
# Valid dates that the sources use as sentinel values for "unknown".
PLACEHOLDER_DATES = (date(1970, 1, 1), date(2099, 12, 31))


def parse_date(column: str) -> Column:
    """Parse a date string, returning null for invalid dates and unsupported formats."""
    date_str = F.col(column)
    iso_str = F.when(date_str.rlike(ISO_DATE_PATTERN), date_str).when(
        date_str.rlike(DAY_FIRST_DATE_PATTERN), _day_first_to_iso(date_str)
    )
    return iso_str.try_cast("date")


def is_known_date(column: str) -> Column:
    """Check that a date is neither null nor one of the `PLACEHOLDER_DATES`."""
    return F.col(column).isNotNull() & ~F.col(column).isin(*PLACEHOLDER_DATES)


def to_iso_date(column: str) -> Column:
    """Normalise a date string to ``yyyy-MM-dd``, or return null if `parse_date` rejects it."""
    date_str = F.col(column)
    iso_str = F.when(date_str.contains("/"), _day_first_to_iso(date_str)).otherwise(
        date_str
    )
    return F.when(parse_date(column).isNotNull(), iso_str)


def detect_date_format(column: str) -> Column:
    """Classify a date string as ``iso``, ``day_first``, ``missing`` or ``invalid``."""
    date_str = F.col(column)
    return (
        F.when(date_str.isNull(), "missing")
        .when(parse_date(column).isNull(), "invalid")
        .when(date_str.contains("/"), "day_first")
        .otherwise("iso")
    )


def year_month(column: str) -> Column:
    """Extract ``yyyy-MM`` from a date or a ``yyyy-MM-dd`` string."""
    return F.col(column).cast("string").substr(1, 7)


def calendar_months_between(start_col: str, end_col: str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (
        12 * (F.year(end_col) - F.year(start_col))
        + F.month(end_col)
        - F.month(start_col)
    )


def _day_first_to_iso(date_str: Column) -> Column:
    return F.concat_ws(
        "-", date_str.substr(7, 4), date_str.substr(4, 2), date_str.substr(1, 2)
    )
