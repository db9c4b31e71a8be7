"""Tests for the data written by repair, export and backfill jobs, beyond their SQL-defined reports."""

from datetime import date
from pathlib import Path

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import values, write_table
from tillhouse.model import SALES
from tillhouse.plans.backfill import DIMENSION_TABLES, FACTS, REJECTED_SALES, backfill
from tillhouse.plans.repair import QUARANTINE_TABLES, REPAIRS, repair_warehouse
from tillhouse.sources.stores import ParquetStore


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder, seed=2)
    return ParquetStore(spark, str(folder))


def test_repair_retains_or_quarantines_every_fact_and_is_idempotent(
    spark, warehouse, tmp_path
):
    first_output, second_output = (
        ParquetStore(spark, str(tmp_path / name)) for name in ("once", "twice")
    )
    repair_warehouse(warehouse, first_output)
    repair_warehouse(first_output, second_output)
    sales_df = warehouse.read(SALES)
    quarantined_df = first_output.read(QUARANTINE_TABLES[SALES])
    assert values(first_output.read(SALES), "sale_id") + values(
        quarantined_df, "sale_id"
    ) == values(sales_df, "sale_id")
    assert values(quarantined_df) < values(sales_df)
    assert values(first_output.read(REPAIRS)) and not values(
        second_output.read(REPAIRS)
    )


def test_backfill_loads_each_sale_or_rejects_it_with_a_reason(
    spark, warehouse, tmp_path
):
    star_store = ParquetStore(spark, str(tmp_path))
    backfill(warehouse, star_store)
    sales_df = warehouse.read(SALES)
    rejected_df = star_store.read(REJECTED_SALES)
    assert values(star_store.read(FACTS), "sale_id") + values(
        rejected_df, "sale_id"
    ) == values(sales_df, "sale_id")
    assert all(
        row.reason.startswith("no date") == (row.sale_date is None)
        for row in rejected_df.collect()
    )
    sale_dates_df = sales_df.select("sale_date").dropna().distinct()
    assert values(star_store.read(DIMENSION_TABLES["time"]), "sale_date") == values(
        sale_dates_df
    )
