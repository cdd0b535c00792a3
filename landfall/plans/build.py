"""End-to-end pipeline from raw inputs to stored reports."""

from functools import partial

from landfall.analytics.reports import MONTHLY_REPORTS
from landfall.periods import Period
from landfall.plans.lake import Lake
from landfall.plans.loading import load_partitions
from landfall.plans.star import StoredStarSchema
from landfall.plans.warehouse import Warehouse
from landfall.quality.constraints import audit_constraints, require_integrity
from landfall.runtime.concurrency import run_concurrently
from landfall.sources.inputs import Inputs
from landfall.sources.tables import Table, save_as


def store_reports(warehouse: Warehouse, period: Period) -> list[Table]:
    """Compute the three standard reports from the star schema and write them to the warehouse."""
    star_schema = StoredStarSchema(warehouse, period)
    write_tasks = [
        partial(save_as, report(star_schema), warehouse.root, name)
        for name, report in MONTHLY_REPORTS.items()
    ]
    return run_concurrently(warehouse.spark, write_tasks)


def build(
    inputs: Inputs, lake: Lake, warehouse: Warehouse, report_period: Period
) -> list[Table]:
    """Extract the inputs, bootstrap, load and audit the warehouse, and return the report tables."""
    lake.extract(inputs)
    warehouse.bootstrap(inputs, lake)
    load_partitions(lake, warehouse)
    require_integrity(audit_constraints(warehouse.model))
    return store_reports(warehouse, report_period)
