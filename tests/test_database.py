from dataclasses import replace
from datetime import date
from decimal import Decimal
from itertools import count

import pytest
from pyspark.sql import functions as F

from tests.support import make_dataframe, payload, make_sale, values, write_table
from tillhouse.model import SALES, STAGING
from tillhouse.plans.star_load import load_star
from tillhouse.sources.database import Database, RetryableSliceError, embedded_database
from tillhouse.streaming.star import CUSTOMER, PRODUCT


@pytest.fixture
def database(spark):
    with embedded_database(spark) as embedded:
        yield embedded


def test_round_trip_preserves_rows_with_parallel_connections(spark, database):
    boundary_row = {
        "sale_id": 2**63 - 1,
        "total_price": Decimal("-99999999.99"),
        "sale_date": date(1, 1, 1),
    }
    df = make_dataframe(
        spark,
        SALES,
        [
            boundary_row,
            {"sale_id": -(2**63)},
            *[{"sale_id": n * 2**55} for n in range(50)],
        ],
    )
    database.create(SALES, df)
    assert database.read(SALES).rdd.getNumPartitions() == database.connections
    assert values(database.read(SALES)) == values(df)
    with pytest.raises(ValueError, match="already holds rows"):
        database.create(SALES, df)


def test_task_retry_does_not_duplicate_rows(spark, database, monkeypatch):
    original_save = Database._save
    duplicate_writes = []

    def save_with_one_duplicate(self, rows, *args, **kwargs):
        original_save(self, rows, *args, **kwargs)
        if not duplicate_writes and not rows.isEmpty():
            duplicate_writes.append(original_save(self, rows.limit(1), *args, **kwargs))

    monkeypatch.setattr(Database, "_save", save_with_one_duplicate)
    df = make_dataframe(spark, SALES, [{"sale_id": 1}, {"sale_id": 2}])
    database.append(SALES.name, df)
    assert duplicate_writes and values(database.read(SALES)) == values(df)


def test_dense_ids_fit_existing_table_with_custom_name_and_32_bit_ids(
    spark, database, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    id_columns = [name for name in SALES.schema.names if name.endswith("_id")]
    database.append(
        "fact_sales",
        make_dataframe(spark, SALES, []).withColumns(
            {name: F.col(name).cast("int") for name in id_columns}
        ),
    )
    star_db = replace(database, table_names={SALES.name: "fact_sales"})
    load_star(
        make_dataframe(
            spark, STAGING, [make_sale(store_name=str(i)) for i in range(20)]
        ),
        star_db,
        dense_ids=True,
    )
    facts_df = database.read(replace(SALES, name="fact_sales"))
    assert (
        values(facts_df, "sale_id")
        == values(facts_df, "store_id")
        == {(i,): 1 for i in range(1, 21)}
    )


def test_connection_count_is_configurable(spark, database):
    database.create(
        SALES, make_dataframe(spark, SALES, [{"sale_id": i} for i in range(100)])
    )
    assert (
        replace(database, options={"numPartitions": "20"})
        .read(SALES)
        .rdd.getNumPartitions()
        == 20
    )


def test_load_inserts_in_slices_and_resumes_on_rerun(spark, database, monkeypatch):
    monkeypatch.setattr("tillhouse.sources.database._LEAST_SLICE_ROWS", 10)
    df = make_dataframe(spark, SALES, [{"quantity": n % 30} for n in range(40)])
    original_execute = Database.execute
    insert_counter = count(1)

    def fail_third_insert(self, *sql):
        if sql[0].startswith("INSERT") and next(insert_counter) == 3:
            raise OSError("connection lost")
        original_execute(self, *sql)

    monkeypatch.setattr(Database, "execute", fail_third_insert)
    with pytest.raises(OSError):
        database.append(SALES.name, df, load="monday")
    assert 0 < database.read(SALES).count() < 40
    for _ in range(2):
        replace(database, options={"numPartitions": "2"}).append(
            SALES.name, df, load="monday"
        )
    assert values(database.read(SALES)) == values(df) and next(insert_counter) == 6


def test_slice_is_retried_only_if_its_insert_was_rolled_back(
    spark, database, monkeypatch
):
    df = make_dataframe(spark, SALES, [{"sale_id": 1}])
    original_execute = Database.execute
    call_counter = count(1)

    def execute_with_deadlocks(self, *sql):
        if sql[0].startswith("DROP") or next(call_counter) == 1:
            raise RetryableSliceError("deadlock")
        original_execute(self, *sql)

    monkeypatch.setattr(Database, "execute", execute_with_deadlocks)
    database.append(SALES.name, df)
    assert values(database.read(SALES)) == values(df)
