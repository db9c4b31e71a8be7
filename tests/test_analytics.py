import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import make_dataframe, values
from tillhouse.analytics.estimates import (
    estimate_customer_reach,
    monthly_order_quantiles,
)
from tillhouse.analytics.forecast import forecast_store_revenue
from tillhouse.analytics.identity import resolve_identities
from tillhouse.analytics.queries import customer_segments
from tillhouse.analytics.regression import fit_units_sold
from tillhouse.analytics.segments import segment_customers
from tillhouse.model import CUSTOMERS, SALES, STORES
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import create_small_dataframe
from tillhouse.quality.profiles import estimated_overview


def test_connected_components_of_path_star_and_cycle_graphs(spark, scratch):
    nodes = random.Random(3).sample(range(-(10**12), 10**12), 500)
    path = sorted(nodes[:200])
    star = nodes[200:450]
    cycle = nodes[450:499]
    edges = [
        *zip(path, path[1:]),
        *[(node, star[0]) for node in star],
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges += [(nodes[499], nodes[499]), (nodes[499], None), *edges[:20]]
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        create_small_dataframe(spark, edges, "a long, b long"), scratch
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [path, star, cycle])
    )


def test_identity_resolution_is_transitive_and_ignores_empty_values(spark, scratch):
    def make_customer(customer_id, email, postal_code):
        person = {"first_name": "A", "last_name": "B", "country": "C"}
        return person | {
            "customer_id": customer_id,
            "email": email,
            "postal_code": postal_code,
        }

    linked = [
        make_customer(9, "x", "1"),
        make_customer(4, "x", "2"),
        make_customer(7, "y", "2"),
        make_customer(8, "y", None),
        make_customer(6, None, "1"),
    ]
    unlinked = [
        make_customer(1, "", ""),
        make_customer(2, "", ""),
        make_customer(3, "X", None),
    ]
    sales_df = make_dataframe(
        spark,
        SALES,
        [{"customer_id": n, "total_price": Decimal(5)} for n in (9, 9, 8, 1, 99, None)],
    )
    identities_df = resolve_identities(
        make_dataframe(spark, CUSTOMERS, linked + unlinked), sales_df, scratch
    )
    expected = [(n, 4, 5, 15) for n in (4, 6, 7, 8, 9)] + [
        (1, 1, 1, 5),
        (2, 2, 1, 0),
        (3, 3, 1, 0),
    ]
    assert values(identities_df) == dict.fromkeys(expected, 1)


def test_regression_matches_least_squares_and_detects_collinearity(spark):
    int_max = 2**31 - 1
    categories = {
        None: [("1.5", 3, 10), ("4.0", 9, 2), ("2.2", 70, 31), ("9.9", 5, -4)],
        "nearly a line": [("0.1", 1000, 1), ("0.2", 2000, 5), ("0.3", 3001, 2)],
        "level": [("1.0", 1, 7), ("2.0", 5, 7), ("3.0", 2, 7)],
        "line": [
            ("0.1", int_max, 1),
            ("0.4", int_max - 300_000_003, 5),
            ("1.1", int_max - 1_000_000_010, 2),
        ],
        "upright": [("3.0", 1, 1), ("3.0", 2, 5), ("3.0", 9, 2)],
        "single": [("3.0", 1, 1), ("4.0", 0, 5)],
    }
    rows = [
        (name, Decimal(x), y, z)
        for name, points in categories.items()
        for x, y, z in points
    ]
    totals_df = create_small_dataframe(
        spark,
        rows,
        "category string, rating decimal(3,1), reviews int, total_quantity long",
    )
    models = {name: model for name, _, *model in fit_units_sold(totals_df).collect()}

    for name in (None, "nearly a line"):
        x, y, z = np.array(categories[name], float).T
        design_matrix = np.column_stack([np.ones_like(x), x, y])
        weights = np.linalg.lstsq(design_matrix, z)[0]
        assert models[name] == pytest.approx(
            [*weights, 1 - np.var(z - design_matrix @ weights) / np.var(z)]
        )
    assert models["level"] == [7, 0, 0, None]
    assert models["line"] == models["upright"] == models["single"] == [None] * 4


@pytest.mark.parametrize(
    ("history", "trend_in_january", "forecast_for_january"),
    [({}, None, None), ({1: 30}, 30, 30), ({1: 30, 3: 60}, 195, 210)],
)
def test_forecast_with_short_history(
    spark, scratch, history, trend_in_january, forecast_for_january
):
    rows = [
        {
            "store_id": 1,
            "sale_date": date(2023, month, 5),
            "total_price": Decimal(price),
        }
        for month, price in history.items()
    ]
    sales_df = make_dataframe(
        spark, SALES, [*rows, {"store_id": 2}, {"sale_date": date(2030, 1, 1)}]
    )
    forecast = {
        row.year_month: row[2:]
        for row in forecast_store_revenue(sales_df, scratch).collect()
    }
    assert len(forecast) == (12 if history else 0)
    assert forecast.get("2024-01", (None, None)) == (
        trend_in_january,
        forecast_for_january,
    )


def test_segments_converge_with_inertia_no_worse_than_spend_quintiles(spark, data_dir):
    rows = (
        customer_segments(spark, data_dir)
        .orderBy("total_spent", "customer_id")
        .collect()
    )
    points = np.log1p(
        [(row.purchase_count, max(float(row.total_spent), 0)) for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(5)]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        return squared_distances[np.arange(len(points)), labels], squared_distances.min(
            axis=1
        )

    assert {row.segment for row in rows} == set(range(5))
    assigned_distances, nearest_distances = compute_distances(
        np.array([row.segment for row in rows])
    )
    assert np.mean(assigned_distances <= nearest_distances) >= 0.99
    assert (
        assigned_distances.sum()
        <= compute_distances(np.arange(len(rows)) * 5 // len(rows))[0].sum()
    )


@pytest.mark.parametrize(
    ("prices", "segments"), [([], 0), ([-3, 0, 0], 1), ([7] * 40 + [1, 20, 21, 900], 5)]
)
def test_no_segment_is_empty_given_enough_distinct_points(
    spark, scratch, prices, segments
):
    sales_df = make_dataframe(
        spark,
        SALES,
        [
            {"customer_id": n, "total_price": Decimal(price)}
            for n, price in enumerate(prices)
        ],
    )
    rows = segment_customers(sales_df, scratch).collect()
    assert len(rows) == len(prices)
    assert {row.segment for row in rows} == set(range(segments))


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    staging_df = spark.range(200_000).selectExpr(
        "id as sale_customer_id",
        "id % 30000 as sale_seller_id",
        "cast(null as long) as sale_product_id",
        "if(id % 2 = 0, '', ' ') as store_name",
        "string(id % 1000) as supplier_name",
    )
    baseline = estimated_overview(staging_df).first()
    assert list(baseline) == pytest.approx(
        [200_000, 200_000, 30_000, 0, 2, 1000], rel=0.03
    )
    assert (
        estimated_overview(staging_df.union(staging_df).repartition(3)).first()[1:]
        == baseline[1:]
    )


def test_reach_deduplicates_customers_at_each_rollup_level(spark):
    stores_df = make_dataframe(
        spark,
        STORES,
        [{"store_id": 1, "country": "X"}, {"store_id": 2, "country": "X"}],
    )
    sales_df = spark.range(150_000).selectExpr(
        "nullif(id % 3, 0) as store_id", "id % 50000 as customer_id"
    )
    reach = {
        row[:3]: row[3:]
        for row in estimate_customer_reach(sales_df, stores_df).collect()
    }
    expected_customers = pytest.approx(50_000, rel=0.03)
    assert reach == {
        ("store", "X", 1): (50_000, expected_customers),
        ("store", "X", 2): (50_000, expected_customers),
        ("store", "Unknown", None): (50_000, expected_customers),
        ("country", "X", None): (100_000, expected_customers),
        ("country", "Unknown", None): (50_000, expected_customers),
        ("all", None, None): (150_000, expected_customers),
    }
    assert values(estimate_customer_reach(sales_df.limit(0), stores_df)) == {
        ("all", None, None, 0, 0): 1
    }


def test_quantiles_are_observed_prices_within_rank_error_bound(spark):
    price_col = (F.pmod(F.xxhash64("id"), F.lit(10**7)) / 100 - 50).cast(
        "decimal(10,2)"
    )
    date_col = F.when(F.col("id") < 3, date(2023, 1, 9)).when(
        F.col("id") > 9, date(2023, 2, 9)
    )
    sales_df = spark.range(60_000).select(
        date_col.alias("sale_date"), price_col.alias("total_price")
    )
    prices_by_month = defaultdict(list)
    for sale_date, total_price in sales_df.dropna().orderBy("total_price").collect():
        prices_by_month[f"{sale_date:%Y-%m}"].append(total_price)

    rows = monthly_order_quantiles(sales_df).collect()
    assert {month: count for month, count, *_ in rows} == {
        month: len(prices) for month, prices in prices_by_month.items()
    }
    for month, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(prices_by_month[month], estimate) + 1,
                bisect_right(prices_by_month[month], estimate) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= count / 1000 + 1 for rank in ranks
            )
