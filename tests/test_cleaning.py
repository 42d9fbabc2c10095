import math

import pytest

from tests.support import assert_same_rows, create_df, collect_sorted_rows, settings
from tillworks.functions.dates import detect_date_format, to_iso_date
from tillworks.functions.text import normalize_email, lower_case
from tillworks.operators.cleaning import (
    clean_customers,
    clean_items,
    clean_orders,
    clean_returns,
)
from tillworks.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, RETURNS

INVALID_DATES = [
    *(
        "12/31/2022",
        "31/02/2022",
        "2023-02-30",
        "2023-02-29",
        "0000-01-01",
        "2023-00-10",
    ),
    *("2023-1-5", "5/3/2022", "05.03.2022", "2023/01/05", "05-01-2023", "+2023-01-05"),
    *("2023-01-05 10:00:00", " 2023-01-05", "2023-01-05\n", "", "junk"),
]
DATE_CASES = [
    ("2023-01-05", "2023-01-05", "iso"),
    ("09/05/2021", "2021-05-09", "day_first"),
    ("29/02/2024", "2024-02-29", "day_first"),
    ("1582-10-10", "1582-10-10", "iso"),
    (None, None, "missing"),
    *((text, None, "invalid") for text in INVALID_DATES),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("policy", ["CORRECTED", "LEGACY", "EXCEPTION"])
def test_date_parsing_is_independent_of_ansi_mode_and_parser_policy(
    spark, ansi, policy
):
    input_df = create_df(spark, [row[:1] for row in DATE_CASES], "text string")
    conf = {"spark.sql.ansi.enabled": ansi, "spark.sql.legacy.timeParserPolicy": policy}
    with settings(spark, conf):
        assert_same_rows(
            collect_sorted_rows(
                input_df.select("text", to_iso_date("text"), detect_date_format("text"))
            ),
            DATE_CASES,
        )


def test_lower_case_follows_unicode(spark):
    words = ["ÉLITE", "Plus ", "İ", "ΟΔΟΣ", "STRAßE"]
    input_df = create_df(spark, [(word,) for word in words], "text string")
    result_df = input_df.select("text", lower_case("text").alias("lowered"))
    assert result_df.dtypes == [("text", "string"), ("lowered", "string")]
    assert dict(collect_sorted_rows(result_df)) == {
        word: word.lower() for word in words
    }


def test_normalize_email_requires_at_sign(spark):
    # Synthetic email addresses.
    cases = {" Ann@Mail.TEST ": "ann@mail.test", "none": None, "": None, None: None}
    emails_df = create_df(spark, [(email,) for email in cases], "email string")
    assert (
        dict(collect_sorted_rows(emails_df.select("email", normalize_email("email"))))
        == cases
    )


def test_clean_orders_drops_duplicates_and_null_ids_but_keeps_negative_totals(spark):
    raw_rows = [
        ("O1", "C1", "05/01/2023", "sent", -1.0, 0.0),
        ("O1", "C1", "05/01/2023", "sent", -1.0, 0.0),
        ("O2", "C1", "junk", None, 0.0, None),
        ("O3", "C1", None, None, None, None),
        ("O4", None, "2023-01-05", "sent", 5.0, 0.0),
        (None, "C1", "2023-01-05", "sent", 5.0, 0.0),
    ]
    assert collect_sorted_rows(
        clean_orders(create_df(spark, raw_rows, ORDERS.schema))
    ) == [
        ("O1", "C1", "2023-01-05", "sent", -1.0, 0.0, True),
        ("O2", "C1", None, None, 0.0, None, False),
        ("O3", "C1", None, None, None, None, None),
    ]


def test_clean_customers_keeps_rows_that_differ_only_in_formatting(spark):
    raw_rows = [
        ("C1", "2023-01-05", "X", "GOLD", None),
        ("C1", "05/01/2023", "X", "Gold", None),
    ]
    cleaned_df = clean_customers(create_df(spark, raw_rows * 2, CUSTOMERS.schema))
    assert (
        collect_sorted_rows(cleaned_df) == [("C1", "2023-01-05", "X", "gold", None)] * 2
    )


def test_clean_items_deduplicates_nulls_nans_and_signed_zeros(spark):
    prices = [None, None, math.nan, math.nan, 0.0, -0.0]
    raw_rows = [("I1", None, None, 0, price, None) for price in prices]
    cleaned_df = clean_items(create_df(spark, raw_rows, ORDER_ITEMS.schema))
    assert_same_rows(
        collect_sorted_rows(cleaned_df.select("unit_price")),
        [(None,), (math.nan,), (0.0,)],
    )
    assert_same_rows(
        collect_sorted_rows(clean_items(cleaned_df)), collect_sorted_rows(cleaned_df)
    )


def test_clean_returns_does_not_truncate_reason(spark):
    reason = "too long " * 5000
    raw_rows = [
        ("R1", None, "01/02/2023", reason, -3.0),
        (None, "O1", "01/02/2023", reason, 1.0),
    ]
    cleaned_df = clean_returns(create_df(spark, raw_rows, RETURNS.schema))
    assert collect_sorted_rows(cleaned_df) == [("R1", None, "2023-02-01", reason, -3.0)]
