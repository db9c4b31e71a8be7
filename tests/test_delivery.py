from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.support import assert_matches_definition, make_dataframe, values, write_table
from tillhouse.marts import catalog
from tillhouse.marts.delivery import (
    write_to_targets,
    refresh_customers,
    refresh_marts,
    check_deliveries,
)
from tillhouse.model import CUSTOMERS, SALES, STAGING
from tillhouse.quality import profiles
from tillhouse.quality.control_totals import BREAKDOWNS, reconcile_revenue
from tillhouse.sinks.targets import (
    ConnectorTarget,
    DatabaseTarget,
    HistoryTarget,
    KeyedTarget,
)
from tillhouse.sources.database import embedded_database
from tillhouse.sources.stores import ParquetStore

LOAD_DATE = date(2025, 3, 9)


def test_reconciliation_fails_for_mart_appended_twice(spark, small_data_dir, tmp_path):
    warehouse = ParquetStore(spark, small_data_dir)
    target = HistoryTarget(spark, str(tmp_path))
    refresh_marts(warehouse, {"only": target}, LOAD_DATE, list(BREAKDOWNS))
    refresh_marts(warehouse, {"only": target}, LOAD_DATE, [catalog.YEARLY_TRENDS])
    refresh_marts(
        warehouse, {"only": target}, date(2025, 3, 10), [catalog.MONTHLY_TRENDS]
    )
    checks = reconcile_revenue(warehouse.read(SALES), target, LOAD_DATE).collect()
    assert [check.mart for check in checks if not check.passed] == [
        catalog.YEARLY_TRENDS.name
    ]


def test_profile_job_writes_secondary_reports(spark, small_data_dir, tmp_path):
    target = HistoryTarget(spark, str(tmp_path))
    profiles.write_profile_reports(
        ParquetStore(spark, small_data_dir).read(STAGING), target
    )
    for layout in profiles.REPORTS.keys() - {profiles.OVERVIEW}:
        assert_matches_definition(
            target.read(layout).to(layout.schema), layout.name, small_data_dir
        )


def test_failed_target_is_reported_without_blocking_other_targets(
    spark, small_data_dir, tmp_path
):
    (tmp_path / "file").write_text("not a folder")
    mart = catalog.CUSTOMER_SALES
    mart_df = mart.compute(ParquetStore(spark, small_data_dir))
    with embedded_database(spark) as database:
        targets = {
            "history": HistoryTarget(spark, str(tmp_path / "history")),
            "broken": HistoryTarget(spark, str(tmp_path / "file")),
            "keyed": KeyedTarget(spark, str(tmp_path / "keyed")),
            "database": DatabaseTarget(database),
            "connector": ConnectorTarget(
                spark, "orc", {"path": f"{tmp_path}/orc/{{table}}"}
            ),
        }
        deliveries = write_to_targets(mart, mart_df, targets, LOAD_DATE)
        assert [
            delivery.target for delivery in deliveries if not delivery.succeeded
        ] == ["broken"]
        for name in targets.keys() - {"broken"}:
            assert values(targets[name].read(mart).to(mart.stored_schema)) == values(
                mart.stamp(mart_df, LOAD_DATE)
            )
    with pytest.raises(RuntimeError, match="1 of 5 deliveries failed"):
        check_deliveries(deliveries)


def test_small_mart_writes_single_file_regardless_of_shuffle_partitions(
    spark, data_dir, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": 200})
    targets = {
        name: HistoryTarget(spark, str(tmp_path / name)) for name in ("first", "second")
    }
    refresh_marts(
        ParquetStore(spark, data_dir), targets, marts=[catalog.STORE_GEO_DISTRIBUTION]
    )
    assert [len(list(tmp_path.glob(f"{name}/*/*/*.parquet"))) for name in targets] == [
        1,
        1,
    ]


def test_history_is_partitioned_by_month_and_sorted_within_files(
    spark, data_dir, tmp_path
):
    mart = catalog.PRODUCT_RATINGS
    target = HistoryTarget(spark, str(tmp_path))
    for load_date in (LOAD_DATE, None):
        target.write(
            mart, mart.stamp(mart.compute(ParquetStore(spark, data_dir)), load_date)
        )
    files = list(tmp_path.glob("*/*/*.parquet"))
    assert {file.parent.name for file in files} == {
        "load_month=202503",
        f"load_month={date.today():%Y%m}",
    }
    for file in files:
        sort_keys = [
            (row["category"] or "", row["rating"])
            for row in pq.read_table(file).to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_refresh_upserts_only_customers_with_new_sales(spark, tmp_path):
    old_sales = [
        {"customer_id": 1, "total_price": Decimal(5)},
        {"customer_id": 2, "total_price": Decimal(7)},
    ]
    new_sales = [
        {"customer_id": 2, "total_price": Decimal(1)},
        {"customer_id": 3},
        {"total_price": Decimal(9)},
    ]
    target = KeyedTarget(spark, str(tmp_path))
    customers_df = make_dataframe(spark, CUSTOMERS, [])
    next_load_date = date(2025, 4, 1)
    refresh_customers(
        make_dataframe(spark, SALES, old_sales),
        make_dataframe(spark, SALES, old_sales),
        customers_df,
        target,
        LOAD_DATE,
    )
    for _ in range(2):
        refresh_customers(
            make_dataframe(spark, SALES, old_sales + new_sales),
            make_dataframe(spark, SALES, new_sales),
            customers_df,
            target,
            next_load_date,
        )
        actual = values(
            target.read(catalog.CUSTOMER_SALES),
            "customer_id",
            "total_spent",
            "created_date",
        )
        assert actual == {
            (1, 5, LOAD_DATE): 1,
            (2, 8, next_load_date): 1,
            (3, None, next_load_date): 1,
        }


def test_ranking_breaks_ties_by_lowest_id_with_nulls_last(spark, tmp_path):
    tied_sales = [
        {"customer_id": i or None, "total_price": Decimal(-1)} for i in range(9, -1, -1)
    ]
    write_table(tmp_path, SALES, [{"customer_id": -5}, *tied_sales])
    write_table(tmp_path, CUSTOMERS, [])
    ranking = catalog.TOP_CUSTOMERS.compute(
        ParquetStore(spark, str(tmp_path))
    ).collect()
    assert [row.customer_id for row in ranking] == [*range(1, 10), None]
