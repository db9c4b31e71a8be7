"""End-to-end CLI tests that run commands in the order an operator would."""

import pytest

from tests.support import HEADER, make_csv_record, drop, values
from tillhouse.cli import main
from tillhouse.model import SALES
from tillhouse.sources.stores import ParquetStore


@pytest.fixture
def run(spark, tmp_path):
    drop(
        tmp_path / "drop",
        "MOCK_DATA.csv",
        [HEADER, make_csv_record(), make_csv_record(store_name="other")],
    )
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


def test_batch_pipeline_loads_csv_appends_delivery_and_refreshes_marts(
    spark, tmp_path, run
):
    run("csv-to-star --drop ~/drop --staging ~/staging --star ~/star")
    run("load-delivery --source ~/staging --star ~/star --delivery again")
    assert ParquetStore(spark, str(tmp_path / "star")).read(SALES).count() == 4

    run("refresh-marts --star ~/star --target history=~/marts --load-date 2025-05-06")
    store_mart_df = spark.read.parquet(str(tmp_path / "marts" / "store_sales_mart"))
    assert values(store_mart_df, "total_revenue", "total_orders", "load_month") == {
        (9, 2, 202505): 2
    }

    run("reconcile-marts --star ~/star --target history=~/marts --load-date 2025-05-06")
    run(
        "refresh-marts --star ~/star --target history=~/marts --mart store_sales_mart --load-date 2025-05-06"
    )
    with pytest.raises(SystemExit, match="don't add up: store_sales_mart$"):
        run(
            "reconcile-marts --star ~/star --target history=~/marts --load-date 2025-05-06"
        )

    run("query --name check_orphans --data ~/star --output ~/orphans")
    assert values(spark.read.parquet(str(tmp_path / "orphans")), "passed") == {
        (True,): 6
    }


def test_streaming_pipeline_publishes_csv_and_loads_star_schema(spark, tmp_path, run):
    with pytest.raises(FileNotFoundError, match="no topic"):
        run("stream-star --topic ~/topic --star ~/live")
    run("publish --drop ~/drop --topic ~/topic")
    run("stream-star --topic ~/topic --star ~/live")
    assert values(spark.read.parquet(str(tmp_path / "live" / "fact_sales")), "seq") == {
        (1,): 1,
        (2,): 1,
    }


def test_error_message_names_missing_option(capsys):
    with pytest.raises(SystemExit):
        main(["load-star", "--source", "somewhere"])
    assert "--star" in capsys.readouterr().err
