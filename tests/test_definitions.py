"""Tests that compare query results with their reference SQL definitions."""

from decimal import Decimal
from pathlib import Path

import pytest

import tillhouse
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_matches_definition, values, write_table
from tillhouse.cli import QUERIES
from tillhouse.model import DIMENSIONS, SALES, STAGING

QUERIES_WITH_SQL = sorted(
    {path.stem for path in Path(tillhouse.__file__).parent.glob("*/sql/*.sql")}
    & set(QUERIES)
)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder, seed=1)
    return str(folder)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITH_SQL if name.startswith("check_")]
)
def test_checks_match_sql_on_empty_tables(spark, tmp_path, name):
    for table in (STAGING, SALES, *DIMENSIONS):
        write_table(tmp_path, table, [])
    assert_matches_definition(QUERIES[name](spark, str(tmp_path)), name, tmp_path)


@pytest.mark.parametrize(
    ("name", "id_column", "definition", "ignoring"),
    [
        ("stream_dim_customer", "customer_id", "latest_customers", ()),
        ("stream_dim_seller", "seller_id", "latest_sellers", ()),
        ("stream_dim_store", "store_id", "latest_stores", ()),
        ("stream_dim_product", "product_id", "latest_products", ()),
        ("stream_dim_time", "time_id", "sale_days", ()),
    ],
)
def test_query_with_surrogate_keys_matches_sql(
    spark, data_dir, name, id_column, definition, ignoring
):
    df = QUERIES[name](spark, data_dir)
    assert_matches_definition(df.drop(id_column), definition, data_dir, ignoring)
    assert df.select(id_column).dropna().distinct().count() == df.count()


def test_dead_letters_match_malformed_messages(spark, data_dir):
    dead_letters_df = QUERIES["stream_dead_letters"](spark, data_dir)
    assert_matches_definition(
        dead_letters_df.drop("reason"), "malformed_messages", data_dir
    )
    assert all(row.reason for row in dead_letters_df.collect())


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("monthly_trends_mart", "year_month", False),
        ("yearly_trends_mart", "year", False),
        ("profile_customers", "customer_count", True),
        ("profile_products", "product_count", True),
        ("profile_suppliers", "supplier_count", True),
    ],
)
def test_report_is_sorted(spark, small_data_dir, name, column, descending):
    actual = [row[column] for row in QUERIES[name](spark, small_data_dir).collect()]
    assert actual == sorted(actual, reverse=descending)


@pytest.mark.parametrize(
    ("name", "column", "expected"),
    [
        ("customer_country_distribution", "total_spent_by_country", [7, 2, -1, None]),
        ("store_geo_distribution", "total_revenue_by_location", [7, 2, -1, None]),
        ("supplier_country_distribution", "total_revenue_by_country", [7, 2, -1, None]),
        ("profile_sales", "total_revenue", [None, 7, 2, -1]),
    ],
)
def test_revenue_reports_sort_descending_with_expected_null_ordering(
    spark, tmp_path, name, column, expected
):
    prices = list(enumerate([Decimal(2), None, Decimal(-1), Decimal(7)]))
    write_table(
        tmp_path,
        STAGING,
        [{"store_country": str(i), "sale_total_price": price} for i, price in prices],
    )
    id_columns = [table.id_column for table in (SALES, *DIMENSIONS)]
    write_table(
        tmp_path,
        SALES,
        [dict.fromkeys(id_columns, i) | {"total_price": price} for i, price in prices],
    )
    for dim in DIMENSIONS:
        write_table(
            tmp_path, dim, [{dim.id_column: i, "country": str(i)} for i, _ in prices]
        )
    assert [
        row[column] for row in QUERIES[name](spark, str(tmp_path)).collect()
    ] == expected
