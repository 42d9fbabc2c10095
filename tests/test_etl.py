"""End-to-end CLI tests using synthetic CSV files."""

import logging

import pytest
from tests.support import data_files, collect_sorted_rows
from tillworks.cli import main
from tillworks.plans import catalog
from tillworks.sources.schemas import FEEDS

RECORDS = {
    "orders": [
        "O1,C1,05/01/2024,sent,200,50",
        "O1,C1,05/01/2024,sent,200.0,50",
        "O2,C1,2024-02-01,sent,-10,0",
        "O3,C2,2024-02-01,sent,free,0",
        "O4,C9,2024-02-01,sent,5,0",
        "O5,,2024-02-01,sent,5,0",
        ",C1,2024-02-01,sent,5,0",
        ",C1,2024-02-01,sent,5,0",
    ],
    "order_items": [
        'I1,O1,P1,1,150,"bed, bath"',
        "I2,O1,P2,1,50,toys",
        "I3,O2,P2,1,10,toys",
        "I4,O3,P2,1,10,toys",
        "I5,O5,P2,1,5,toys",
    ],
    "customers": ["C1,2023-01-01,Ardenia,GOLD,", "C2,01/01/2023,Ardenia,gold,"],
    "returns": [
        "R1,O1,2024-01-09,torn,120",
        "R2,O3,2024-02-09,torn,1",
        "R3,O9,2024-02-09,torn,1",
    ],
}
OUTPUTS = [
    "enriched_orders",
    "orphaned_order_items",
    "customer_lifetime_rank",
    "rolling_order_counts",
    "category_revenue_share",
    "flagged_returns",
    "return_rates",
]


@pytest.fixture
def folders(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for feed in FEEDS:
        csv_text = "\n".join([feed.header, *RECORDS[feed.name]])
        (tmp_path / "in" / f"{feed.name}.csv").write_text(csv_text)
    return str(tmp_path / "in"), str(tmp_path / "out")


def read_summary(tmp_path):
    (csv_path,) = (tmp_path / "out/top_refund_customers").glob("*.csv")
    return csv_path.read_text()


def test_batch_reports_metrics_and_warnings_and_preserves_output_on_gate_failure(
    spark, folders, tmp_path, caplog
):
    with caplog.at_level(logging.WARNING):
        assert main(["batch", *folders]) == 0
    assert "orders: 2 rejected as null_key" in caplog.text
    assert "orders: 1 values of total_amount read as null" in caplog.text
    assert "negative_net_amount in 1 of 4 rows" in caplog.text
    assert (
        read_summary(tmp_path) == "customer_id,total_refund_amount\nC1,240.0\nC2,1.0\n"
    )
    rejected_rows = collect_sorted_rows(
        spark.read.parquet(f"{folders[1]}/rejected_rows")
    )
    assert rejected_rows == [("orders", "null_key", ",C1,2024-02-01,sent,5,0", 2)]

    metrics = dict(collect_sorted_rows(spark.read.parquet(f"{folders[1]}/run_metrics")))
    expected_source_counts = {
        "orders": [8, 2, 4],
        "order_items": [5, 0, 5],
        "customers": [2, 0, 2],
        "returns": [3, 0, 3],
    }
    for source, counts in expected_source_counts.items():
        assert [
            metrics.pop(f"{source}_{step}") for step in ("read", "rejected", "clean")
        ] == counts
    assert metrics == dict(zip(OUTPUTS, [4, 1, 2, 4, 3, 3, 2])) | {
        "top_refund_customers": 2,
        "orders_without_customer": 1,
        "null_customer_rows": 0,
        "negative_net_rows": 1,
    }

    files_before = data_files(tmp_path / "out")
    assert main(["batch", *folders, "--gate", "strict", "--strict-casts"]) == 1
    assert "orders: 1 rejected as bad_cast:total_amount" in caplog.text
    assert "Quality gate failed: negative_net_amount in 1 of 3 rows" in caplog.text
    assert data_files(tmp_path / "out") == files_before


def test_merge_spellings_deduplicates_normalized_customers(spark, folders, tmp_path):
    with open(tmp_path / "in/customers.csv", "a") as file:
        file.write("\nC1,01/01/2023,Ardenia,Gold,")
    assert main(["batch", *folders]) == 0
    assert "C1,480.0" in read_summary(tmp_path)
    assert main(["batch", *folders, "--merge-spellings"]) == 0
    assert "C1,240.0" in read_summary(tmp_path)


def test_quoted_newline_fails_unless_multi_line_is_enabled(
    spark, folders, tmp_path, caplog
):
    with open(tmp_path / "in/returns.csv", "a") as file:
        file.write('\nR4,O3,2024-02-09,"torn\nbox",5')
    assert main(["batch", *folders]) == 1
    assert "returns.csv ends inside a quoted field" in caplog.text
    assert not (tmp_path / "out").exists()
    assert main(["batch", *folders, "--multi-line"]) == 0
    assert "C2,6.0" in read_summary(tmp_path)


def test_drop_command_quarantines_invalid_lines_and_publishes_valid_rows(
    spark, folders, tmp_path
):
    assert main(["drop", *folders]) == 0
    assert read_summary(tmp_path) == "customer_id,total_refund_amount\nC1,240.0\n"
    (tmp_path / "in/returns.csv").write_text("\n".join(RECORDS["returns"]))
    assert main(["drop", *folders, "--mend-headers"]) == 0

    def read_output(table_name, *columns):
        return collect_sorted_rows(
            spark.read.parquet(f"{folders[1]}/{table_name}").select(*columns)
        )

    rejected_lines = read_output("rejected_lines", "line_no", "reject_reason")
    assert rejected_lines == [
        (5, "bad_cast:total_amount"),
        (8, "null_key"),
        (9, "null_key"),
    ]
    assert read_output("enriched_orders", "item_id", "month") == [
        ("I1", 1),
        ("I2", 1),
        ("I3", 2),
    ]
    assert read_output("orphaned_order_items", "item_id") == [("I4",), ("I5",)]
    assert read_summary(tmp_path) == "customer_id,total_refund_amount\nC1,240.0\n"


def test_cli_lists_and_runs_plans_with_options(spark, small_shop, tmp_path, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(catalog.plans())

    command = ["run", "top_customers_per_country", small_shop, "--save", str(tmp_path)]
    assert main([*command, "--set", "ranks=2"]) == 0
    assert set(
        collect_sorted_rows(spark.read.parquet(str(tmp_path)).select("spend_rank"))
    ) == {(1,), (2,)}
    with pytest.raises(SystemExit, match="no option depth"):
        main([*command, "--set", "depth=2"])
