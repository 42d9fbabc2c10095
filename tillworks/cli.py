"""Run the shop's data jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from tillworks.jobs import etl, history, mart, order_changes, publish
from tillworks.jobs.backfill import Backfill
from tillworks.jobs.incremental import IncrementalRun, NotStartedError
from tillworks.operators.headers import mend_headers
from tillworks.operators.quality import GATE_MODES, QualityGateError
from tillworks.plans import catalog
from tillworks.session import get_session, local_settings
from tillworks.sources.csv_files import OpenQuoteError, read_lines
from tillworks.sources.tables import Tables
from tillworks.storage.compaction import ROWS_PER_FILE, compact
from tillworks.storage.outputs import write_table
from tillworks.storage.scratch import clear_scratch
from tillworks.streaming.ingest import CsvIngest

log = logging.getLogger(__name__)

_OPTION_TYPES = {
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    int: int,
    float: float,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if the quality gate stopped it."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, plan in catalog.plans().items():
            print(f"{name:34}{_get_doc_summary(plan)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)
    settings = local_settings(args.cores) if args.cores else {}
    spark = get_session(f"tillworks {args.command}", settings | dict(args.conf))
    try:
        args.run(spark, args)
    except (NotStartedError, OpenQuoteError, QualityGateError) as error:
        log.error("%s", error)
        return 1
    finally:
        clear_scratch(spark)
    return 0


def _batch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the whole job on orders.csv, order_items.csv, customers.csv and returns.csv."""
    metrics = etl.run_batch(
        spark,
        args.data_dir,
        args.output_dir,
        rules=GATE_MODES[args.gate],
        strict_casts=args.strict_casts,
        multi_line=args.multi_line,
        merge_spellings=args.merge_spellings,
        csv_options=dict(args.csv_option),
    )
    metrics.show(metrics.count(), truncate=False)


def _drop(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate a folder of CSV files line by line, and publish what passes."""
    lines = read_lines(spark, args.data_dir)
    if args.mend_headers:
        lines = mend_headers(lines)
    etl.run_drop(lines, args.output_dir, rules=GATE_MODES[args.gate])


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the new CSV files of a landing folder into typed tables and a quarantine."""
    job = CsvIngest(spark, args.output_dir, args.interval)
    job.watch(args.data_dir)
    job.wait()


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the months of the enriched table that no earlier backfill has finished."""
    tables = Tables(spark, args.data_dir)
    table = publish.enriched_table(spark, args.output_dir)
    Backfill(
        table, tables.orders, tables.customers, tables.items, args.months_per_step
    ).run()


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the change feeds to a table that is already stored."""
    tables = Tables(spark, args.data_dir)
    folder = args.output_dir
    if args.table == "orders":
        order_changes.upsert_orders(folder, tables.order_updates)
    elif args.table == "enriched":
        order_changes.refresh_enriched(
            folder, tables.order_updates, tables.customers, tables.items
        )
    elif args.table == "orphans":
        order_changes.release_orphans(folder, tables.order_updates)
    else:
        history.merge_updates(folder, tables.customer_updates)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the change feeds to all eight outputs, or with --first build them from the sources."""
    tables = Tables(spark, args.data_dir)
    run = IncrementalRun(spark, args.output_dir, GATE_MODES[args.gate])
    if args.first:
        run.start(tables)
    else:
        run.apply(tables.order_updates, tables.customer_updates)


def _mart(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish item sales as a star schema, keeping the keys that were given before."""
    mart.publish_mart(Tables(spark, args.data_dir), args.output_dir)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files of the stored enriched table."""
    report = compact(publish.enriched_table(spark, args.output_dir), args.rows_per_file)
    report.show(report.count())


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the plans that the list command shows, on a folder of raw Parquet tables."""
    plan = catalog.plans()[args.plan]
    parameters = dict(list(inspect.signature(plan).parameters.items())[2:])
    options = {}
    for name, text in args.set:
        if name not in parameters:
            raise SystemExit(
                f"{args.plan} has no option {name}; it has {sorted(parameters)}"
            )
        options[name] = _OPTION_TYPES.get(parameters[name].annotation, str)(text)
    result = plan(spark, args.data_dir, **options)
    if args.save:
        result = write_table(result, args.save)
    result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillworks", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the plans.")

    def add(run: Callable, *paths: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__[1:], help=_get_doc_summary(run), description=run.__doc__
        )
        command.set_defaults(run=run)
        for path in paths:
            command.add_argument(path)
        command.add_argument(
            "--cores", type=int, help="run on so many cores of this machine"
        )
        _add_key_value_option(command, "--conf", "a Spark setting")
        return command

    batch, drop, watch, backfill, update = (
        add(run, "data_dir", "output_dir")
        for run in (_batch, _drop, _watch, _backfill, _update)
    )
    load = add(_load, "data_dir", "output_dir")
    for command in (batch, drop, load):
        command.add_argument(
            "--gate",
            choices=GATE_MODES,
            default="default",
            help="strict stops on negative amounts",
        )
    batch.add_argument(
        "--strict-casts", action="store_true", help="reject rows with bad values"
    )
    batch.add_argument(
        "--multi-line", action="store_true", help="allow line breaks in fields"
    )
    batch.add_argument(
        "--merge-spellings",
        action="store_true",
        help="drop repeats in other spellings too",
    )
    _add_key_value_option(batch, "--csv-option", "an option of Spark's CSV reader")
    drop.add_argument(
        "--mend-headers",
        action="store_true",
        help="take files with swapped columns or no header",
    )
    watch.add_argument(
        "--interval", help='keep running, and look every "5 minutes" for example'
    )
    backfill.add_argument(
        "--months-per-step", type=int, default=Backfill.months_per_step
    )
    update.add_argument("table", choices=("orders", "enriched", "orphans", "history"))
    load.add_argument(
        "--first", action="store_true", help="start anew from the four sources"
    )
    add(_mart, "data_dir", "output_dir")
    add(_compact, "output_dir").add_argument(
        "--rows-per-file", type=int, default=ROWS_PER_FILE
    )

    run = add(_run)
    run.add_argument("plan", choices=catalog.plans(), metavar="plan")
    run.add_argument("data_dir")
    run.add_argument(
        "--save", metavar="PATH", help="write the whole result there as Parquet"
    )
    _add_key_value_option(
        run, "--set", "an option of the plan, such as as_of or output_dir"
    )
    return parser


def _add_key_value_option(
    command: argparse.ArgumentParser, flag: str, meaning: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    command.add_argument(
        flag, type=pair, action="append", default=[], metavar="NAME=VALUE", help=meaning
    )


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
