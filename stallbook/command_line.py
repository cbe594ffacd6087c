"""Load the marketplace's order warehouse and refresh its customer mart."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from stallbook.catalog import discover_queries
from stallbook.functions.dates import to_naive_utc, utc_now
from stallbook.mart.refresh import rebuild_mart, rebuild_mart_if_valid, refresh_mart
from stallbook.mart.store import MartStore
from stallbook.plans.load import load_warehouse
from stallbook.plans.nightly import run_nightly
from stallbook.plans.repair import CUSTOMER_ID_MAP, repair_customers
from stallbook.plans.retention import (
    MEMBER_ARCHIVE,
    erase_dormant_customers,
    purge_unused_members,
)
from stallbook.schemas import (
    CHANGE_LOGS,
    FEED,
    MART,
    MART_QUARANTINE,
    REJECTED_ORDERS,
    WAREHOUSE_TABLES,
)
from stallbook.session import build_session
from stallbook.sources.feeds import read_extracts
from stallbook.sources.partner_files import ingest_partner_files
from stallbook.sources.tables import Table, publish
from stallbook.sources.warehouse import Warehouse, WarehouseStore
from stallbook.streaming import alerts, ingest, tallies, upserts

_OPTIONS = {
    "--extracts": {"required": True, "help": "folder with the eight source tables"},
    "--warehouse": {
        "required": True,
        "help": "folder with the dimensions and the fact",
    },
    "--mart": {
        "required": True,
        "help": "folder with the mart, its quarantine and its log",
    },
    "--delivery": {"required": True, "help": "folder with the partner's CSV files"},
    "--data": {"required": True, "help": "folder with the source and warehouse tables"},
    "--output": {"required": True, "help": "folder to write the result to"},
    "--now": {
        "type": datetime.fromisoformat,
        "help": "time of the run in UTC; default: the clock",
    },
    "--cutoff": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first day that is recent",
    },
    "--changed-only": {
        "action": "store_true",
        "help": "stamp only rows whose values change",
    },
    "--strict": {
        "action": "store_true",
        "help": "publish nothing if any row breaks a constraint",
    },
}


def _create_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Create the four warehouse tables, or reset them to empty."""
    WarehouseStore.create(spark, args.warehouse)


def _create_mart(spark: SparkSession, args: Namespace) -> None:
    """Create the mart, quarantine and log tables, or reset them to empty."""
    MartStore(spark, args.mart).set_up()


def _load(spark: SparkSession, args: Namespace) -> None:
    """Merge the four sources into the warehouse."""
    extracts = read_extracts(spark, args.extracts)
    store = WarehouseStore.open(spark, args.warehouse)
    load_warehouse(extracts, store, args.now, args.changed_only).counts().show()


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Recompute the mart for the customers that changed since its last refresh."""
    warehouse = Warehouse.read(spark, args.warehouse)
    mart = MartStore(spark, args.mart)
    refresh_mart(warehouse, mart, args.now.date()).summary().show()


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Recompute the whole mart."""
    warehouse = Warehouse.read(spark, args.warehouse)
    mart = MartStore(spark, args.mart)
    if not args.strict:
        rebuild_mart(warehouse, mart, args.now.date())
        return
    violations = rebuild_mart_if_valid(warehouse, mart, args.now.date())
    violations.show()
    if not violations.first().published:
        raise SystemExit("constraints are broken; the mart was left as it was")


def _nightly(spark: SparkSession, args: Namespace) -> None:
    """Load the warehouse, then refresh the mart."""
    extracts = read_extracts(spark, args.extracts)
    store = WarehouseStore.open(spark, args.warehouse)
    mart = MartStore(spark, args.mart)
    load_result, refresh_result = run_nightly(
        extracts, store, mart, args.now, args.changed_only
    )
    load_result.counts().show()
    refresh_result.summary().show()


def _ingest_partner(spark: SparkSession, args: Namespace) -> None:
    """Conform the external partner's CSV files to the feed schema."""
    ingest_partner_files(spark, args.delivery, args.output)


def _merge_customers(spark: SparkSession, args: Namespace) -> None:
    """Merge duplicate customers (same name and email) in the warehouse and the mart."""
    repair_customers(
        WarehouseStore.open(spark, args.warehouse), MartStore(spark, args.mart)
    )


def _archive_unused_members(spark: SparkSession, args: Namespace) -> None:
    """Move craftsmen, products and customers that no fact row references to the archive."""
    purge_unused_members(WarehouseStore.open(spark, args.warehouse))


def _erase_dormant(spark: SparkSession, args: Namespace) -> None:
    """Write the warehouse and mart to a new directory without dormant customers' personal data."""
    store = WarehouseStore.open(spark, args.warehouse)
    mart = MartStore(spark, args.mart)
    erasure = erase_dormant_customers(store, mart, args.cutoff, args.output)
    erasure.verdicts.groupBy("erased").count().show()


def _compact_tables(tables: Iterable[Table]) -> None:
    for table in tables:
        table.compact()
        for directory in table.superseded():
            print(directory)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact each table into a single directory and print the superseded directories."""
    store = WarehouseStore.open(spark, args.warehouse)
    mart = MartStore(spark, args.mart)
    auxiliary_specs = (
        FEED,
        REJECTED_ORDERS,
        CUSTOMER_ID_MAP,
        MEMBER_ARCHIVE,
        *CHANGE_LOGS.values(),
    )
    _compact_tables(map(store.table, (*WAREHOUSE_TABLES, *auxiliary_specs)))
    _compact_tables([mart.rows, mart.quarantine, mart.log])


def _compact_streams(spark: SparkSession, args: Namespace) -> None:
    """Like compact, but for streaming output tables. The streams must be stopped first."""
    streaming_specs = (*alerts.TABLES, *ingest.TABLES, *tallies.TABLES, *upserts.TABLES)
    specs = (*streaming_specs, *WAREHOUSE_TABLES, MART, MART_QUARANTINE)
    _compact_tables(Table(spark, args.output, spec) for spec in specs)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query and save the result under its name, alongside any other outputs."""
    query = discover_queries()[args.name]
    options = (
        {"output": args.output}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    publish(query(spark, args.data, **options), args.output, args.name).show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="stallbook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable[..., None], *options: str
    ) -> ArgumentParser:
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
        command.set_defaults(job=job, now=utc_now())
        return command

    add_command("create-warehouse", _create_warehouse, "--warehouse")
    add_command("create-mart", _create_mart, "--mart")
    add_command("load", _load, "--extracts", "--warehouse", "--now", "--changed-only")
    add_command("refresh", _refresh, "--warehouse", "--mart", "--now")
    add_command("rebuild", _rebuild, "--warehouse", "--mart", "--now", "--strict")
    add_command(
        "nightly",
        _nightly,
        "--extracts",
        "--warehouse",
        "--mart",
        "--now",
        "--changed-only",
    )
    add_command("ingest-partner", _ingest_partner, "--delivery", "--output")
    add_command("merge-customers", _merge_customers, "--warehouse", "--mart")
    add_command("purge-members", _archive_unused_members, "--warehouse")
    add_command(
        "erase-dormant", _erase_dormant, "--warehouse", "--mart", "--cutoff", "--output"
    )
    add_command("compact", _compact, "--warehouse", "--mart")
    add_command("compact-streams", _compact_streams, "--output")
    add_command("query", _query, "--data", "--output").add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of %(choices)s",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process's command-line arguments."""
    args = _build_parser().parse_args(argv)
    args.now = to_naive_utc(args.now)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("stallbook").setLevel(logging.INFO)
    args.job(build_session("stallbook"), args)
