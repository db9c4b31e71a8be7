"""Tests for the physical plan properties that queries need to scale to large tables."""

import re

import pytest

from tillhouse.cli import QUERIES
from tillhouse.marts.catalog import MARTS


@pytest.fixture
def plan_of(spark, small_data_dir, capsys):
    def explain(name):
        QUERIES[name](spark, small_data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", MARTS)
def test_mart_scans_fact_table_once_and_avoids_unscalable_operators(plan_of, name):
    plan = plan_of(name)
    assert not re.search("Cartesian|NestedLoop|Window|Python|collect_", plan)
    assert plan.count("wh_sales.parquet") <= 1
    assert ("TakeOrderedAndProject" in plan) == name.startswith(
        ("top_", "highest_", "lowest_", "most_")
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("yearly_trends_mart", ["sale_date total_price"]),
        (
            "category_revenue_mart",
            ["product_id quantity total_price", "product_id category"],
        ),
        ("store_reach_approx", ["customer_id store_id", "store_id country"]),
        ("order_value_quantiles", ["sale_date total_price"]),
        ("profile_sales", ["sale_total_price store_country"]),
        (
            "profile_global_approx",
            [
                "sale_customer_id sale_seller_id sale_product_id store_name supplier_name"
            ],
        ),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    schemas = re.findall(r"ReadSchema: (.*)", plan_of(name))
    assert [" ".join(re.findall(r"(\w+):", schema)) for schema in schemas] == columns


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("check_decimal_fit", r"PushedFilters: .*GreaterThanOrEqual\(product_rating"),
        ("supplier_sales_mart", r"PushedFilters: .*IsNotNull\(supplier_id"),
        ("mart_history_append", r"PartitionFilters: .*load_month#\d+ = 202501"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, condition):
    assert re.search(condition, plan_of(name))


def test_quantiles_preserve_scan_parallelism(plan_of):
    assert "Coalesce" not in plan_of("order_value_quantiles")


@pytest.mark.parametrize(
    ("name", "parser"),
    [("load_report", "from_csv("), ("stale_product_suppliers", '"seal"')],
)
def test_rows_are_parsed_once_regardless_of_downstream_filters(plan_of, name, parser):
    assert plan_of(name).count(parser) == 1
