"""Incremental jobs reach the same table state regardless of interruptions and reruns."""

from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pytest

from tests.support import Stopped, data_files, create_df, collect_sorted_rows
from tillworks.jobs import history
from tillworks.plans.catalog import sql_for
from tillworks.plans.enrichment import enriched_orders
from tillworks.sources.schemas import (
    CUSTOMER_UPDATES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_UPDATES,
)
from tillworks.sources.tables import Tables
from tillworks.storage.keyed import KeyedTable


def inject_failure(table_class, method):
    return mock.patch.object(table_class, method, side_effect=Stopped)


def test_small_merge_does_not_rewrite_existing_history_files(
    spark, medium_shop, tmp_path
):
    raw = Tables(spark, medium_shop)
    history.initialize_history(str(tmp_path), raw.customers)
    before = data_files(tmp_path)
    history.merge_updates(
        str(tmp_path), raw.customer_updates.filter("update_id <= 100")
    )

    after = data_files(tmp_path)
    assert before.items() < after.items()
    added_df = spark.read.parquet(
        *(str(tmp_path / name) for name in after.keys() - before.keys())
    )
    assert added_df.count() <= 200


def test_late_update_turns_noop_update_into_new_version(spark, tmp_path):
    def merge_update(update_id, day, tier):
        update = (update_id, datetime(2024, 1, day), "C1", None, "X", tier, None)
        merged_df = history.merge_updates(
            str(tmp_path), create_df(spark, [update], CUSTOMER_UPDATES)
        )
        return collect_sorted_rows(
            merged_df.select("version_no", "customer_tier", "valid_to")
        )

    customers_df = create_df(
        spark, [("C1", None, "X", "Basic", None)], CUSTOMERS.schema
    )
    history.initialize_history(str(tmp_path), customers_df)
    assert merge_update(1, 20, "BASIC") == [(1, "basic", None)]
    assert merge_update(2, 10, "plus") == [
        (1, "basic", date(2024, 1, 10)),
        (2, "plus", date(2024, 1, 20)),
        (3, "basic", None),
    ]
