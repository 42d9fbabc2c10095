"""Streaming results match batch results regardless of arrival order and interruptions."""

import logging
import re
from collections import defaultdict
from datetime import datetime
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_shop import HOT_KEYS, generate_edge_case_tables
from tests.support import (
    Stopped,
    assert_matches_sql,
    collect_sorted_rows,
    started_ahead,
    write_part,
    write_tables,
)
from tillworks.cli import main
from tillworks.operators import lanes
from tillworks.plans import catalog, streams
from tillworks.sources.schemas import RETURNS
from tillworks.sources.tables import TableStreams
from tillworks.storage import keyed
from tillworks.streaming.ingest import CleanOrders, CsvIngest
from tillworks.streaming.job import StreamJob
from tillworks.streaming.matching import ExcessRefundAlerts

STREAMED_TABLES = {
    "stream_csv_ingest": ["csv_lines"],
    "stream_clean_orders": ["shop_orders"],
    "stream_enriched_orders": ["shop_orders", "shop_order_items"],
    "stream_category_revenue_share": ["shop_orders"],
    "stream_rolling_order_counts": ["shop_orders"],
    "stream_excess_refund_alerts": ["shop_orders", "shop_returns"],
    "stream_top_refund_customers": ["shop_returns"],
    "stream_upsert_orders": ["order_updates"],
    "stream_update_quality": ["order_updates"],
}
NUM_BATCHES = 3


def inject_failure_before_commit():
    """Fail each job's second micro-batch once, after its writes complete, to force a replay."""
    original_for_each_batch = StreamJob._for_each_batch
    failed_jobs = set()

    def patched_for_each_batch(job, stream, handler):
        def process_and_fail_once(batch_df, batch_id):
            handler(batch_df, batch_id)
            if (
                job.folder.endswith("replayed")
                and batch_id == 1
                and job.folder not in failed_jobs
            ):
                failed_jobs.add(job.folder)
                raise Stopped

        original_for_each_batch(job, stream, process_and_fail_once)

    return mock.patch.object(StreamJob, "_for_each_batch", patched_for_each_batch)


def get_batch_rows(table, rows, batch_id):
    if table == "csv_lines":
        file_names = sorted({row[0] for row in rows})[batch_id::NUM_BATCHES]
        return [row for row in rows if row[0] in file_names]
    return rows[batch_id::NUM_BATCHES]


@pytest.fixture(scope="module")
def replays(request, spark, tmp_path_factory):
    tables = generate_edge_case_tables(seed=3)
    base_dir = tmp_path_factory.mktemp("deliveries")

    def ingest_batch(name, batch_id):
        for table in STREAMED_TABLES[name]:
            write_part(
                base_dir / name,
                table,
                get_batch_rows(table, tables[table], batch_id),
                batch_id,
            )
        return catalog.plans()[name](
            spark, f"{base_dir}/{name}", f"{base_dir}/{name}/replayed"
        )

    def verify_replay(name):
        for table in tables.keys() - STREAMED_TABLES[name]:
            write_part(base_dir / name, table, tables[table])
        ingest_batch(name, 0)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            ingest_batch(name, 1)
        assert_matches_sql(
            ingest_batch(name, 2), f"{base_dir}/{name}", catalog.sql_for(name)
        )

    hot_keys_patch = mock.patch.object(lanes, "hot_keys", return_value=HOT_KEYS)
    with inject_failure_before_commit(), hot_keys_patch, started_ahead(
        request, verify_replay
    ) as futures:
        yield futures


def test_each_batch_reads_only_referenced_id_ranges(spark, tmp_path):
    num_batches = 11
    range_width = keyed.NARROWEST_RANGE
    for batch_id in range(num_batches):
        # 3% of returns arrive late and reference orders from batch `batch_id // 2`.
        order_ids = [f"O{batch_id * range_width + i}" for i in range(100)]
        returned_order_ids = order_ids[3:] + [
            f"O{batch_id // 2 * range_width + i}" for i in range(3)
        ]
        orders = [(key, "C1", None, None, 1.0, 0.0) for key in order_ids]
        returns = [(f"R{batch_id}", key, None, None, 2.0) for key in returned_order_ids]
        write_part(tmp_path, "shop_orders", orders, batch_id)
        write_part(tmp_path, "shop_returns", returns, batch_id)

    original_near = keyed.RangeLog.near
    ranges_read = defaultdict(set)

    def record_ranges_read(log, keys, before):
        df = original_near(log, keys, before)
        ranges_read[before] |= set(
            map(int, re.findall(r"id_range=(\d+)", str(df.inputFiles())))
        )
        return df

    single_file_streams = TableStreams(spark, str(tmp_path), batch_bytes=1)
    with mock.patch.object(keyed.RangeLog, "near", record_ranges_read):
        job = ExcessRefundAlerts(spark, f"{tmp_path}/output")
        alerts_df = job.catch_up(
            single_file_streams.orders, single_file_streams.returns
        )
    assert ranges_read == {0: set()} | {
        batch_id: {batch_id // 2} for batch_id in range(1, num_batches)
    }
    assert alerts_df.count() == 100 * num_batches


def test_negative_refund_promotes_unchanged_customer_into_top_ten(spark, tmp_path):
    ids = range(1, 12)
    static_tables = {
        "shop_orders": [(f"O{n}", f"C{n}", None, None, 1.0, 0.0) for n in ids],
        "shop_customers": [(f"C{n}", None, None, None, None) for n in ids],
        "shop_order_items": [(f"I{n}", f"O{n}", None, None, None, None) for n in ids],
    }
    write_tables(tmp_path, static_tables)

    def ingest_refunds(batch_id, amounts):
        returns = [
            (f"R{batch_id}", f"O{n}", None, None, float(amount))
            for n, amount in amounts
        ]
        write_part(tmp_path, "shop_returns", returns, batch_id)
        top_customers_df = streams.stream_top_refund_customers(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
        return [row.total_refund_amount for row in top_customers_df.collect()]

    assert ingest_refunds(1, zip(ids, ids)) == [*range(11, 1, -1)]
    assert ingest_refunds(2, [(11, -20)]) == [*range(10, 0, -1)]
    assert ingest_refunds(3, [(11, 30)]) == [21, *range(10, 1, -1)]


def test_backlog_loads_when_headers_arrive_in_later_batch(spark, tmp_path):
    reversed_lines = sorted(
        generate_edge_case_tables(seed=3)["csv_lines"], key=lambda line: -line[1]
    )
    write_tables(tmp_path, {})
    batch_size = len(reversed_lines) // 3 + 1
    for batch_id in range(3):
        write_part(
            tmp_path,
            "csv_lines",
            reversed_lines[batch_id * batch_size :][:batch_size],
            batch_id,
        )
    counts_df = streams.stream_csv_ingest(
        spark, str(tmp_path), f"{tmp_path}/output", batch_bytes=1
    )
    assert len(list((tmp_path / "output/orders").glob("batch=*"))) == 3
    assert_matches_sql(counts_df, str(tmp_path), catalog.sql_for("stream_csv_ingest"))


def test_deleted_order_is_restored_only_by_newer_update(spark, tmp_path):
    def ingest_update(update_id, day, is_deleted, customer_id="C1"):
        order = ("O1", customer_id, "2024-01-05", "sent", 1.0, 0.0)
        update = (update_id, datetime(2026, 7, day), is_deleted, *order)
        write_part(tmp_path, "order_updates", [update], update_id)
        current_df = streams.stream_upsert_orders(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
        return collect_sorted_rows(current_df.select("last_update_id"))

    assert ingest_update(1, 10, False) == [(1,)]
    assert ingest_update(2, 12, True) == []
    assert ingest_update(3, 11, False) == []
    assert ingest_update(4, 12, False) == [(4,)]
    assert ingest_update(5, 13, False, customer_id=None) == [(4,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/output/rejected").select("update_id")
    ) == [(5,)]


def test_late_order_updates_rolling_counts_across_month_boundary(spark, tmp_path):
    def ingest_orders(batch_id, order_dates):
        orders = [(f"O{batch_id}", "C1", day, None, None, None) for day in order_dates]
        write_part(tmp_path, "shop_orders", orders, batch_id)
        counts_df = streams.stream_rolling_order_counts(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
        return [row[-1] for row in collect_sorted_rows(counts_df)]

    assert ingest_orders(0, ["2024-01-24", "2024-02-07", "2024-02-08"]) == [1, 1, 2]
    assert ingest_orders(1, ["31/01/2024"]) == [1, 2, 2, 2]


def test_spike_in_missing_keys_logs_warning(spark, tmp_path, caplog):
    updates = [
        (day * 100 + i, datetime(2026, 7, day), False, "O1", "C1" if i else None)
        for day, count in [(1, 10), (2, 9)]
        for i in range(count)
    ]
    write_part(
        tmp_path, "order_updates", [(*update, *(None,) * 4) for update in updates]
    )
    with caplog.at_level(logging.WARNING):
        metrics_df = streams.stream_update_quality(spark, str(tmp_path))
    assert [row[-1] for row in collect_sorted_rows(metrics_df)] == [False, True]
    assert caplog.messages == ["Missing keys surge on 2026-07-02: 1 of 9 order updates"]


def test_job_with_trigger_interval_keeps_ingesting_new_files(spark, tmp_path):
    write_part(tmp_path, "shop_orders", [])
    job = CleanOrders(spark, f"{tmp_path}/output", interval="100 milliseconds")
    job.start(TableStreams(spark, str(tmp_path)).orders)
    try:
        for i in (1, 2):
            orders = [
                (key, "C1", None, None, None, None) for key in ("O1", f"O{i}", None)
            ]
            write_part(tmp_path, "shop_orders", orders, i)
            for query in spark.streams.active:
                query.processAllAvailable()
    finally:
        job.stop()
    assert collect_sorted_rows(job.result().select("order_id")) == [("O1",), ("O2",)]
    assert spark.read.parquet(f"{tmp_path}/output/rejected").count() == 2
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_new_csv_files_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    for i in (1, 2):
        # Synthetic records; the second is intentionally malformed.
        lines = [RETURNS.header, f"R{i},O1,,,5", f"R{i},O1,,,five"]
        (landing_dir / f"returns_{i}.csv").write_text("\n".join(lines))
        assert main(["watch", str(landing_dir), output_dir]) == 0

    job = CsvIngest(spark, output_dir)
    assert collect_sorted_rows(job.table(RETURNS).read().select("return_id")) == [
        ("R1",),
        ("R2",),
    ]
    assert collect_sorted_rows(job.quarantine.read().select("line_no")) == [(3,), (3,)]
