"""Build marts, write them to targets and report the status of each write."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.actions import run_concurrently, format_error
from tillhouse.folders import ScratchSpace
from tillhouse.marts import catalog
from tillhouse.marts.catalog import Mart, Rollup
from tillhouse.marts.customers import customer_totals
from tillhouse.session import temporary_settings
from tillhouse.sinks.targets import TableLayout, Target
from tillhouse.sources.stores import TableSource

log = logging.getLogger(__name__)

# Let AQE coalesce the shuffle partitions of a cached mart to avoid writing many small files.
_COALESCE_WHEN_CACHED = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


class Delivery(NamedTuple):
    """The outcome of writing one mart to one target."""

    mart: str
    target: str
    error: str | None

    @property
    def succeeded(self) -> bool:
        return self.error is None


def check_deliveries(deliveries: Sequence[Delivery]) -> None:
    """Raise if any delivery failed, so that a job can't succeed with a mart missing."""
    failures = [
        f"{mart} to {target}: {error}" for mart, target, error in deliveries if error
    ]
    if failures:
        raise RuntimeError(
            f"{len(failures)} of {len(deliveries)} deliveries failed.\n"
            + "\n".join(failures)
        )


def write_to_targets(
    layout: TableLayout,
    df: DataFrame,
    targets: Mapping[str, Target],
    load_date: date | None = None,
) -> list[Delivery]:
    """Compute ``df`` once and write it to each target in turn. Failed writes are reported and don't stop the rest."""
    dated_df = layout.stamp(df, load_date)
    if len(targets) > 1:
        with temporary_settings(df.sparkSession, _COALESCE_WHEN_CACHED):
            dated_df.persist()
    try:
        return [
            _write_to_target(layout, dated_df, name, target)
            for name, target in targets.items()
        ]
    finally:
        dated_df.unpersist()


def _write_to_target(
    layout: TableLayout, df: DataFrame, target_name: str, target: Target
) -> Delivery:
    try:
        target.write(layout, df)
    except Exception as error:
        log.error(
            "%s did not reach target %s: %s",
            layout.name,
            target_name,
            format_error(error),
        )
        return Delivery(layout.name, target_name, format_error(error))
    return Delivery(layout.name, target_name, None)


def refresh_marts(
    warehouse: TableSource,
    targets: Mapping[str, Target],
    load_date: date | None = None,
    marts: Sequence[Mart] = catalog.PUBLISHED_MARTS,
) -> list[Delivery]:
    """Build marts from the star schema and write each to every target with the same load date.

    Shared rollups are materialized first, so the twenty published marts need only five scans of the
    fact table, regardless of the number of targets.
    """
    spark, load_date = warehouse.spark, load_date or date.today()
    ref_counts = Counter(mart.rollup for mart in marts)

    with ScratchSpace(spark) as scratch:

        def build_rollup(rollup: Rollup) -> DataFrame:
            rollup_df = rollup.compute(warehouse)
            return scratch.table(rollup_df) if ref_counts[rollup] > 1 else rollup_df

        rollups = dict(
            zip(
                ref_counts,
                run_concurrently(
                    spark, [partial(build_rollup, rollup) for rollup in ref_counts]
                ),
            )
        )

        def publish_mart(mart: Mart) -> list[Delivery]:
            return write_to_targets(
                mart, mart.from_rollup(rollups[mart.rollup]), targets, load_date
            )

        results = run_concurrently(
            spark, [partial(publish_mart, mart) for mart in marts]
        )
    return [delivery for deliveries in results for delivery in deliveries]


def refresh_customers(
    sales_df: DataFrame,
    new_sales_df: DataFrame,
    customers_df: DataFrame,
    target: Target,
    load_date: date | None = None,
) -> None:
    """Upsert customer mart rows into a keyed target for customers with new sales.

    ``sales_df`` must contain all sales, including the new ones. Totals are recomputed rather than
    incremented, which makes the refresh idempotent.
    """
    mart = catalog.CUSTOMER_SALES
    changed_ids_df = new_sales_df.select("customer_id").distinct()
    updates_df = customer_totals(sales_df, customers_df).join(
        changed_ids_df, "customer_id", "left_semi"
    )
    target.write(mart, mart.stamp(updates_df, load_date))
