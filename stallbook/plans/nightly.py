"""The nightly cycle from raw extracts to the customer report."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from stallbook.mart.refresh import RefreshReport, refresh_mart
from stallbook.mart.store import MartStore
from stallbook.operators.joins import union_all
from stallbook.plans.load import LoadReport, load_warehouse
from stallbook.schemas import LOAD_TIME
from stallbook.sources.feeds import Extracts
from stallbook.sources.warehouse import Warehouse, WarehouseStore


def get_next_load_time(warehouse: Warehouse, now: datetime) -> datetime:
    """Return ``now`` or one second after the latest stored load time, whichever is later.

    The mart refresh relies on strictly increasing load times.
    """
    tables = (warehouse.facts, *warehouse.dimensions.values())
    (latest,) = (
        union_all(df.select(LOAD_TIME) for df in tables).agg(F.max(LOAD_TIME)).first()
    )
    return now if latest is None else max(now, latest + timedelta(seconds=1))


def run_nightly(
    extracts: Extracts,
    store: WarehouseStore,
    mart: MartStore,
    now: datetime,
    changed_only: bool = False,
) -> tuple[LoadReport, RefreshReport]:
    """Load the warehouse, then refresh the mart from the loaded data."""
    load_time = get_next_load_time(store.read(), now)
    load_report = load_warehouse(extracts, store, load_time, changed_only)
    return load_report, refresh_mart(store.read(), mart, load_time.date())
