"""Tests for loads where every task that reads the input fails partway through its first attempt and is retried."""

import pytest
from pyspark import TaskContext

from tests.support import make_sale, values, write_table
from tillhouse.model import STAGING
from tillhouse.operators.numbering import assign_dense_ids

SALE_COUNT = 600


@pytest.fixture
def unreliable_sales(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    for part in range(2):
        (tmp_path / f"staged {part}").mkdir()
        sales = [
            make_sale(sale_quantity=n, store_name=str(n % 3 and n))
            for n in range(part, SALE_COUNT, 2)
        ]
        write_table(tmp_path / f"staged {part}", STAGING, sales)
    return spark.read.parquet(f"{tmp_path}/staged */*.parquet").mapInArrow(
        fail_first_attempt, STAGING.schema
    )


def test_dense_ids_have_no_duplicates_or_gaps(unreliable_sales, scratch):
    numbered_df = assign_dense_ids(unreliable_sales, "n", scratch, above=-1).rows
    assert (
        values(numbered_df, "n")
        == values(numbered_df, "sale_quantity")
        == {(n,): 1 for n in range(SALE_COUNT)}
    )
