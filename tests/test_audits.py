"""Tests for data quality audits on small inputs with hand-computed results. Each sale totals 4.50 by default."""

from datetime import date

from tests.support import make_dataframe, make_sale, values
from tillhouse.model import SALES, STAGING
from tillhouse.quality import audits, constraints


def test_product_fanout_doubles_fact_rows_for_two_colours(spark):
    colour_variants = [
        make_sale(product_color="red"),
        make_sale(product_color="red"),
        make_sale(product_color="blue"),
    ]
    unaffected_sales = [
        make_sale(product_name="other"),
        make_sale(product_brand=None),
        make_sale(product_brand=None, product_color="blue"),
    ]
    audit_df = audits.audit_product_fanout(
        make_dataframe(spark, STAGING, colour_variants + unaffected_sales)
    )
    assert values(
        audit_df, "product_rows", "staged_rows", "fact_rows", "excess_revenue"
    ) == {(2, 3, 6, 13.5): 1}


def test_customer_fanout_triples_fact_rows_for_three_postal_codes(spark):
    sales = [make_sale(customer_postal_code=code) for code in ("1", "1", "2", None)] + [
        make_sale(customer_age=3)
    ]
    audit_df = audits.audit_customer_fanout(make_dataframe(spark, STAGING, sales))
    assert values(
        audit_df, "customer_rows", "staged_rows", "fact_rows", "excess_revenue"
    ) == {(3, 4, 12, 36): 1}


def test_only_sales_with_null_join_keys_are_dropped(spark):
    retained = [make_sale(), make_sale(product_color=None, customer_email="")]
    dropped = [
        make_sale(customer_age=None),
        make_sale(product_weight=None, supplier_contact=None, sale_total_price=None),
    ]
    assert set(
        values(
            audits.audit_dropped_sales(
                make_dataframe(spark, STAGING, retained + dropped)
            )
        )
    ) == {
        (False, False, False, False, False, 2, 9),
        (True, False, False, False, False, 1, 4.5),
        (False, False, True, False, True, 1, 0),
    }


def test_facts_differing_only_by_sale_id_are_duplicates(spark):
    fact = {
        "store_id": 7,
        "sale_date": date(2023, 1, 2),
        "total_price": make_sale()["sale_total_price"],
    }
    facts = [fact | {"sale_id": sale_id} for sale_id in (3, 9, 5)] + [
        fact | {"sale_id": 1, "quantity": 1}
    ]
    assert values(
        audits.audit_duplicate_sales(make_dataframe(spark, SALES, facts))
    ) == {(3, 9, 7, date(2023, 1, 2), 3, 9): 1}


def test_key_conflict_requires_non_null_key_with_multiple_variants(spark):
    phone_variants = [make_sale(store_phone=phone) for phone in ("1", "1", "2", None)]
    non_conflicting = [
        make_sale(store_name="other"),
        make_sale(store_city=None),
        make_sale(store_city=None, store_phone="3"),
    ]
    conflicts_df = constraints.count_key_conflicts(
        make_dataframe(spark, STAGING, phone_variants + non_conflicting)
    )
    counts_by_dimension = {row.dimension: row[1:] for row in conflicts_df.collect()}
    assert counts_by_dimension.pop("store") == (2, 1, 2, 4)
    assert counts_by_dimension == dict.fromkeys(
        ["customer", "seller", "product", "supplier"], (1, 0, 0, 0)
    )
