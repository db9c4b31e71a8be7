from collections import Counter
from decimal import Decimal

import pytest

from tests.support import make_dataframe, make_sale, values, write_table
from tillhouse.cli import QUERIES
from tillhouse.model import (
    CUSTOMERS,
    DIMENSIONS,
    FACT_DIMENSIONS,
    PETS,
    PRODUCTS,
    SALES,
    STAGING,
    STORES,
)
from tillhouse.operators.dimensions import insert_new_rows, count_variants
from tillhouse.plans import incremental
from tillhouse.plans.star_load import (
    QUARANTINE,
    load_constrained_star,
    load_star,
    load_star_and_marts,
)
from tillhouse.quality.constraints import count_orphans, validate_key_constraints
from tillhouse.sinks.targets import HistoryTarget
from tillhouse.sources.stores import ParquetStore


def test_inserts_only_new_keys_and_null_keys_never_conflict(spark):
    existing_store = {"name": "known", "location": "l", "city": "c", "country": "x"}
    existing_rows = [
        existing_store | {"store_id": 7},
        existing_store | {"store_id": 2**40},
        existing_store | {"store_id": 9, "city": None},
    ]
    location = {"store_location": "l", "store_city": "c", "store_country": "x"}
    staged_rows = [
        location | {"store_name": "known", "store_phone": "ignored"},
        location | {"store_name": "known ", "store_state": "B", "store_phone": "1"},
        location | {"store_name": "known ", "store_state": "A", "store_phone": "2"},
        *[
            location | {"store_name": "known", "store_city": None, "store_phone": phone}
            for phone in (None, "3", "3")
        ],
    ]
    merged_df = insert_new_rows(
        make_dataframe(spark, STORES, existing_rows),
        count_variants(make_dataframe(spark, STAGING, staged_rows), STORES),
        STORES,
    )
    assert values(merged_df.filter("not is_new"), "store_id") == {
        (7,): 1,
        (9,): 1,
        (2**40,): 1,
    }
    assert values(
        merged_df.filter(f"is_new and store_id > {2**40}"),
        "name",
        "city",
        "state",
        "phone",
    ) == {
        ("known ", "c", "A", "2"): 1,
        ("known", None, None, None): 1,
        ("known", None, None, "3"): 1,
    }


@pytest.mark.parametrize("dim", DIMENSIONS, ids=lambda dim: dim.entity)
def test_dimension_merge_matches_row_by_row_insert(spark, data_dir, dim):
    def project(row, columns):
        return tuple(row[column] for column in columns)

    warehouse = ParquetStore(spark, data_dir)
    staged_rows, existing_rows = [
        row.asDict() for row in warehouse.read(STAGING).collect()
    ], warehouse.read(dim).collect()
    if dim is PETS:
        owner_ids_by_key = {}
        for owner in (
            warehouse.read(CUSTOMERS)
            .dropna(subset=list(CUSTOMERS.natural_key))
            .collect()
        ):
            owner_ids_by_key.setdefault(
                project(owner, CUSTOMERS.natural_key), []
            ).append(owner.customer_id)
        owner_key = CUSTOMERS.staged(CUSTOMERS.natural_key)
        staged_rows = [
            row | {"customer_id": owner_id}
            for row in staged_rows
            for owner_id in owner_ids_by_key.get(project(row, owner_key), [])
        ]
    candidates = {project(row, dim.staged(dim.attributes)) for row in staged_rows}
    seen_keys = {project(row, dim.natural_key) for row in existing_rows}
    inserted_keys = Counter()
    for candidate in candidates:
        key = project(dict(zip(dim.attributes, candidate)), dim.natural_key)
        if None in key or key not in seen_keys:
            seen_keys.add(key)
            inserted_keys[key] += 1

    merged_rows = QUERIES[f"load_{dim.entity}s"](spark, data_dir).collect()
    new_rows = [row for row in merged_rows if row.is_new]
    assert Counter(row[:-1] for row in merged_rows if not row.is_new) == Counter(
        map(tuple, existing_rows)
    )
    assert Counter(project(row, dim.natural_key) for row in new_rows) == inserted_keys
    assert (
        len({row[1:-1] for row in new_rows} & candidates)
        == len({row[0] for row in new_rows})
        == len(new_rows)
    )
    assert min(row[0] for row in new_rows) > max(row[0] for row in existing_rows)


def test_dense_keys_continue_from_max_sale_id(spark, data_dir):
    warehouse = ParquetStore(spark, data_dir)
    numbered_df = QUERIES["assign_dense_keys"](spark, data_dir)
    staged_df = warehouse.read(STAGING)
    max_id = max(row.sale_id for row in warehouse.read(SALES).collect())
    assert sorted(row.sale_id for row in numbered_df.collect()) == list(
        range(max_id + 1, max_id + 1 + staged_df.count())
    )
    assert values(numbered_df.drop("sale_id")) == values(
        staged_df, *numbered_df.columns[1:]
    )


SALES_WITH_SHARED_KEYS = [
    make_sale(sale_quantity=1, product_color="red", customer_postal_code="1"),
    make_sale(sale_quantity=2, product_color="blue", customer_postal_code="2"),
    make_sale(
        sale_quantity=3, product_color="red", customer_postal_code="1", store_city=None
    ),
]


def test_constrained_load_quarantines_invalid_rows_sets_created_at_and_deduplicates_customers(
    spark, tmp_path
):
    invalid_sales = [
        make_sale(customer_pet_name=None),
        make_sale(product_rating=Decimal(10)),
        make_sale(product_rating=Decimal(-10)),
    ]
    warehouse = ParquetStore(spark, str(tmp_path))
    load_constrained_star(
        make_dataframe(spark, STAGING, SALES_WITH_SHARED_KEYS + invalid_sales),
        warehouse,
    )
    assert values(warehouse.read(QUARANTINE), "violated_column") == {
        ("customer_pet_name",): 1,
        ("product_rating",): 2,
    }
    assert values(warehouse.read(SALES), "quantity") == {(1,): 2, (2,): 2}
    all_tables_df = spark.read.parquet(
        *[str(tmp_path / f"{table.name}.parquet") for table in (*DIMENSIONS, SALES)]
    )
    (timestamp_row,) = all_tables_df.select("created_at").distinct().collect()
    assert timestamp_row.created_at is not None


def test_marts_are_not_written_if_star_load_fails(spark, tmp_path):
    write_table(tmp_path, STAGING, [make_sale()])
    write_table(tmp_path, PRODUCTS, [{"product_id": 1}])
    populated_warehouse = ParquetStore(spark, str(tmp_path))
    targets = {"only": HistoryTarget(spark, str(tmp_path / "marts"))}
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        load_star_and_marts(populated_warehouse, populated_warehouse, targets)
    assert not (tmp_path / "marts").exists()


def test_incremental_load_writes_one_fact_per_sale_across_retries(
    spark, tmp_path, monkeypatch
):
    warehouse = ParquetStore(spark, str(tmp_path))
    load_star(make_dataframe(spark, STAGING, SALES_WITH_SHARED_KEYS), warehouse)
    before = {table: values(warehouse.read(table)) for table in (*DIMENSIONS, SALES)}
    delivery_df = make_dataframe(
        spark, STAGING, [*SALES_WITH_SHARED_KEYS, SALES_WITH_SHARED_KEYS[0], {}]
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(incremental, "number_facts", lambda *_, **__: 1 / 0)
        incremental.load_delivery(delivery_df, warehouse, "march")
    assert values(warehouse.read(SALES)) == before[SALES]
    report = values(incremental.load_delivery(delivery_df, warehouse, "march"))
    after = {table: values(warehouse.read(table)) for table in before}

    assert set(report) == {
        ("wh_customers", 2, 1, 3, 1),
        ("wh_pets", 2, 1, 3, 1),
        ("wh_sellers", 1, 1, 2, 1),
        ("wh_products", 2, 1, 3, 2),
        ("wh_stores", 2, 1, 3, 2),
        ("wh_suppliers", 1, 1, 2, 1),
        ("wh_sales", 8, 5, 13, 0),
    }
    assert all(before[table] <= after[table] for table in before)
    assert all(len({row[0] for row in rows}) == rows.total() for rows in after.values())
    assert all(
        check.passed and check.null_rows == 0
        for check in count_orphans(warehouse).collect()
    )
    first_customer_id = min(before[CUSTOMERS])[0]
    assert (
        sum(fact[1] == first_customer_id for fact in after[SALES] - before[SALES]) == 4
    )

    assert values(incremental.load_delivery(delivery_df, warehouse, "march")) == report
    assert all(
        values(warehouse.read(table)) == after[table]
        for table in (*FACT_DIMENSIONS, PETS, SALES)
    )
