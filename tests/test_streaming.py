"""Test streaming jobs with multiple batches, out-of-order data and restarts. Malformed payloads are synthetic."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_definition,
    make_dataframe,
    payload,
    count_rows_read,
    make_sale,
    send_messages,
    values,
    write_table,
)
from tillhouse.model import STAGING, STREAM_KEYED_DIMENSIONS
from tillhouse.operators.messages import parse_sales
from tillhouse.plans.incremental import extend_dimensions
from tillhouse.sinks.tables import AppendOnlyTable, KeyedTable
from tillhouse.sources.stores import ParquetStore
from tillhouse.sources.topics import FolderTopic
from tillhouse.streaming import marts, star
from tillhouse.streaming.jobs import AppendJob, RunningRanking, RunningTotal
from tillhouse.streaming.lookups import KeyIndex, PendingFactStream


@pytest.fixture
def shuffled(spark, data_dir, tmp_path):
    """Stream the sample messages out of order in three batches, each mixing early and late messages."""
    messages = pq.read_table(f"{data_dir}/sale_messages.parquet").sort_by(
        [("seq", "descending")]
    )
    (tmp_path / "topic").mkdir()
    for batch_id in range(3):
        pq.write_table(
            messages[batch_id::3], tmp_path / "topic" / f"{batch_id}.parquet"
        )
    return FolderTopic(spark, str(tmp_path / "topic"), files_per_batch=1).stream()


def read_topic_stream(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic")).stream()


def test_star_schema_is_independent_of_batching_and_order(shuffled, data_dir, tmp_path):
    job = star.StarStream(shuffled, str(tmp_path / "job"))
    job.catch_up()
    definitions = (
        "latest_customers",
        "latest_sellers",
        "latest_products",
        "latest_stores",
    )
    for dim, definition in zip(star.STREAM_DIMENSIONS, definitions):
        assert_matches_definition(
            job.tables[dim].read().drop(dim.id_column), definition, data_dir
        )
    assert_matches_definition(
        job.tables[star.TIME].read().drop("time_id", "last_seq"), "sale_days", data_dir
    )
    facts_df = job.describe_facts(
        "customer_email", "seller_email", "supplier_name", "store_phone", "sale_date"
    )
    other_columns = "customer_postal_code seller_last_name product_name product_brand product_price store_name store_location"
    assert_matches_definition(
        facts_df,
        "stream_star_schema",
        data_dir,
        [*other_columns.split(), "sale_day_of_week"],
    )


def best_sellers(stream, folder, count=10):
    return RunningRanking(
        marts.product_totals(stream), folder, star.PRODUCT.key, "total_quantity", count
    )


STREAMING_AGGREGATES = {
    "stream_monthly_trends": lambda stream, folder: RunningTotal(
        marts.monthly_trends(stream), folder, ["year_month"]
    ),
    "stream_progress": lambda stream, folder: RunningTotal(
        marts.daily_progress(stream), folder, ["sent_day"]
    ),
    "stream_drop_resends": lambda stream, folder: RunningTotal(
        marts.distinct_sales(stream), folder, ["payload_digest"]
    ),
    "stream_top_products": best_sellers,
    "stream_store_mart": lambda stream, folder: RunningTotal(
        marts.store_totals(stream), folder, star.STORE.key
    ),
}


@pytest.mark.parametrize("definition", STREAMING_AGGREGATES)
def test_running_aggregates_are_idempotent_on_batch_replay(
    shuffled, data_dir, tmp_path, definition
):
    failing_job = STREAMING_AGGREGATES[definition](shuffled, str(tmp_path / "job"))
    original_store = failing_job._store

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped")

    failing_job._store = store_then_fail
    with pytest.raises(StreamingQueryException, match="stopped"):
        failing_job.catch_up()
    job = STREAMING_AGGREGATES[definition](shuffled, str(tmp_path / "job"))
    job.catch_up()
    assert_matches_definition(job.read().drop("payload_digest"), definition, data_dir)


@pytest.mark.parametrize(
    ("few_groups", "partitions", "suffix"),
    [(True, 4, "delta"), (False, 8, "changelog")],
)
def test_configures_state_store_by_cardinality_without_changing_session_conf(
    spark, tmp_path, few_groups, partitions, suffix
):
    send_messages(tmp_path / "topic", {1: payload()})
    trends_df = marts.monthly_trends(read_topic_stream(spark, tmp_path))
    original_conf = spark.conf.getAll
    RunningTotal(
        trends_df, str(tmp_path / "job"), ["year_month"], few_groups
    ).catch_up()
    assert (
        len(list(tmp_path.glob(f"job/checkpoint/state/0/*/1.{suffix}"))) == partitions
    )
    assert spark.conf.getAll == original_conf


def test_processes_messages_exactly_once_despite_crash_redelivery_and_checkpoint_loss(
    spark, tmp_path, monkeypatch
):
    def make_job():
        return star.StarStream(
            read_topic_stream(spark, tmp_path), str(tmp_path / "job")
        )

    first_batch = {
        20: payload(supplier_name="second", product_color="red"),
        21: "{}",
        22: "garbled",
    }
    send_messages(tmp_path / "topic", first_batch)
    original_append = AppendOnlyTable.append

    def fail_on_facts(table, part, rows):
        if table.path.endswith("fact_sales"):
            raise OSError("no space")
        original_append(table, part, rows)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="no space"
    ):
        patch.setattr(AppendOnlyTable, "append", fail_on_facts)
        make_job().catch_up()
    product_ids = values(make_job().tables[star.PRODUCT].read(), "product_id")

    late_messages = {10: payload(supplier_name="first", product_color="blue")}
    send_messages(tmp_path / "topic", first_batch | late_messages)
    send_messages(tmp_path / "topic", late_messages)
    make_job().catch_up()
    job = make_job()
    job.checkpoint = str(tmp_path / "another checkpoint")
    job.catch_up()

    facts = values(
        job.describe_facts("supplier_name", "product_color"),
        "seq",
        "supplier_name",
        "product_color",
    )
    assert facts == {(10, "first", "red"): 1, (20, "first", "red"): 1}
    assert values(job.tables[star.PRODUCT].read(), "product_id") == product_ids
    assert [table.read().count() for table in job.tables.values()] == [2] * 5
    assert values(job.dead_letters.read(), "seq", "payload") == {(22, "garbled"): 1}


@pytest.fixture
def whole_reads(monkeypatch):
    """Spy on ``KeyedTable.read`` and record the table for each full scan."""
    scanned_tables = []
    original_read = KeyedTable.read
    monkeypatch.setattr(
        KeyedTable,
        "read",
        lambda table: scanned_tables.append(table) or original_read(table),
    )
    return scanned_tables


@pytest.mark.parametrize("customers", [100, 1000])
def test_batch_processes_only_changed_rows_regardless_of_dimension_size(
    spark, tmp_path, whole_reads, customers
):
    for seqs in (range(customers), range(10_000, 10_005)):
        send_messages(
            tmp_path / "topic",
            {seq: f'{{"customer_email": "{seq % 10_000}"}}' for seq in seqs},
        )
        job = star.DimensionStream(
            read_topic_stream(spark, tmp_path), str(tmp_path / "job"), [star.CUSTOMER]
        )
        query = job.start()
        query.awaitTermination()
    (state_metrics,) = query.lastProgress.stateOperators
    assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated, whole_reads) == (
        customers,
        5,
        [],
    )
    assert values(job.tables[star.CUSTOMER].changed_by(1), "customer_id") == {
        (seq,): 1 for seq in range(5)
    }
    assert {path.name for path in (tmp_path / "job").iterdir()} == {
        "checkpoint",
        "dead_letters",
        "dim_customer",
    }


def test_each_table_reads_only_its_own_rows_of_a_batch(spark, tmp_path):
    key_columns = ("customer_email", "seller_email", "product_name", "store_name")
    num_sales = 200
    sales = {
        seq: payload(**dict.fromkeys(key_columns, f"key {seq}"))
        for seq in range(num_sales)
    }
    send_messages(tmp_path / "topic", sales | {-1: "garbled"})
    job = star.StarStream(read_topic_stream(spark, tmp_path), str(tmp_path / "job"))
    original_conf = spark.conf.getAll
    # The topic, the sales and each of the four large dimensions are read twice.
    assert 2 * num_sales < count_rows_read(spark, job.catch_up) < 13 * num_sales
    assert (job.facts.read().count(), job.dead_letters.read().count()) == (num_sales, 1)
    assert spark.conf.getAll == original_conf


def test_handles_empty_batches_malformed_batches_and_missing_keys(spark, tmp_path):
    missing_key_messages = {
        3: "{}",
        4: payload(customer_email=None),
        5: payload(customer_email=""),
    }
    for files in ([{}], [{1: None, 2: ""}] * 2, [missing_key_messages] * 2):
        for messages in files:
            send_messages(tmp_path / "topic", messages)
        job = star.StarStream(read_topic_stream(spark, tmp_path), str(tmp_path / "job"))
        job.catch_up()
    assert values(job.dead_letters.read(), "seq", "reason") == {
        (1, "no payload"): 1,
        (2, "empty payload"): 1,
    }
    customers = values(
        job.tables[star.CUSTOMER].read(), "customer_id", "customer_email"
    )
    assert customers == {(3, None): 1, (4, None): 1, (5, ""): 1}
    assert values(job.facts.read(), "seq", "customer_id", "seller_id") == {(5, 5, 4): 1}


def test_redelivered_batch_skips_lookup_unless_it_has_new_sales(
    spark, tmp_path, monkeypatch
):
    lookup_calls, original_look_up = [], star.look_up
    monkeypatch.setattr(
        star,
        "look_up",
        lambda *args: lookup_calls.append(args) or original_look_up(*args),
    )
    first_batch = {1: payload(), 3: payload(customer_email=None), 4: None, 5: payload()}
    for messages, expected_calls in (
        (first_batch, 1),
        (first_batch, 1),
        (first_batch | {2: payload()}, 2),
    ):
        send_messages(tmp_path / "topic", messages)
        job = star.StarStream(read_topic_stream(spark, tmp_path), str(tmp_path / "job"))
        job.catch_up()
        assert len(lookup_calls) == expected_calls
    assert values(job.facts.read(), "seq", "customer_id") == {
        (1, 1): 1,
        (2, 1): 1,
        (5, 1): 1,
    }
    assert values(job.tables[star.CUSTOMER].read(), "customer_id") == {(1,): 1, (3,): 1}
    assert values(job.dead_letters.read(), "seq") == {(4,): 1}


def test_new_checkpoint_bootstraps_from_tables_after_messages_expire(spark, tmp_path):
    for seq, supplier in enumerate(["first", "second"]):
        send_messages(
            tmp_path / supplier,
            {seq: payload(supplier_name=supplier, product_color=supplier)},
        )
        job = star.DimensionStream(
            FolderTopic(spark, str(tmp_path / supplier)).stream(),
            str(tmp_path),
            [star.PRODUCT],
        )
        job.checkpoint += supplier
        job.catch_up()
    products_df = job.tables[star.PRODUCT].read()
    assert values(products_df, "product_id", "supplier_name", "product_color") == {
        (0, "first", "second"): 1
    }


def test_ranking_is_fully_recomputed_only_when_a_top_product_total_decreases(
    spark, tmp_path, whole_reads
):
    batches = [
        ({"a": 5, "b": 4, "c": 3}, "ab", 0),
        ({"a": 1, "d": 9}, "ad", 0),
        ({"d": -9}, "ab", 1),
    ]
    for batch_id, (quantities, expected_top, expected_scans) in enumerate(batches):
        sales = [
            payload(product_name=name, sale_quantity=quantity)
            for name, quantity in quantities.items()
        ]
        send_messages(tmp_path / "topic", dict(enumerate(sales, 10 * batch_id)))
        job = best_sellers(
            read_topic_stream(spark, tmp_path), str(tmp_path / "job"), count=2
        )
        job.catch_up()
        assert (
            sorted(row.product_name for row in job.read().collect()),
            len(whole_reads),
        ) == (list(expected_top), expected_scans)


def test_small_batch_prunes_each_key_index_before_shuffle(
    spark, data_dir, scratch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    sales_df = scratch.table(
        make_dataframe(spark, STAGING, [make_sale()] * 5).withColumnRenamed("id", "seq")
    )
    joined_df = KeyIndex(ParquetStore(spark, data_dir), scratch.table).look_up(sales_df)
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    semi_join_on_scan_pattern = r"BroadcastHashJoin .*LeftSemi.*\n(?:.*Filter .*\n)?.*FileScan parquet \[\S*,(\w+_id)#"
    assert sorted(re.findall(semi_join_on_scan_pattern, plan)) == sorted(
        dim.id_column for dim in STREAM_KEYED_DIMENSIONS
    )


def test_stream_opened_on_small_topic_reads_large_batch_with_full_parallelism(
    spark, tmp_path
):
    send_messages(tmp_path / "topic", {seq: f"{seq**9:x}" * 2 for seq in range(25_000)})
    stream = read_topic_stream(spark, tmp_path)
    partition_counts = []
    for file_index in range(1, 12):
        send_messages(tmp_path / "topic", {-file_index: payload()})
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: partition_counts.append(batch_df.rdd.getNumPartitions())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert partition_counts == [
        spark.read.parquet(str(tmp_path / "topic")).rdd.getNumPartitions()
    ]


def test_strict_dimensions_accept_only_valid_messages(spark, tmp_path):
    invalid_payload = payload(customer_last_name="refused", product_reviews=2.0)
    send_messages(
        tmp_path / "topic",
        {1: payload(customer_last_name="accepted"), 2: invalid_payload, 3: "garbled"},
    )
    job = star.StrictDimensionStream(
        read_topic_stream(spark, tmp_path), str(tmp_path / "job")
    )
    job.catch_up()
    assert set(values(job.verdicts())) == {
        (1, True, 0, None),
        (2, False, 1, "product_reviews"),
    }
    assert values(job.tables[star.CUSTOMER].read(), "customer_last_name") == {
        ("accepted",): 1
    }
    assert set(values(job.dead_letters.read(), "seq", "payload")) == {
        (2, invalid_payload),
        (3, "garbled"),
    }


def test_pending_sales_are_loaded_once_when_late_dimensions_arrive(
    spark, tmp_path, scratch
):
    for dim in STREAM_KEYED_DIMENSIONS:
        write_table(tmp_path, dim, [])
    warehouse = ParquetStore(spark, str(tmp_path))
    extend_dimensions(
        make_dataframe(spark, STAGING, [make_sale()]),
        warehouse,
        STREAM_KEYED_DIMENSIONS,
        "first",
        scratch,
    )
    new_keys = {"customer_email": "", "store_name": "new"}
    sales = [
        payload(),
        payload(**new_keys),
        payload(product_brand=None),
        payload(sale_date="", store_name="new"),
    ]
    send_messages(tmp_path / "topic", dict(enumerate(sales, 1)))

    job = PendingFactStream(
        read_topic_stream(spark, tmp_path), str(tmp_path / "job"), warehouse
    )
    job.catch_up()
    assert values(job.facts.read(), "seq") == {(1,): 1}
    late_dimensions_df = make_dataframe(
        spark, STAGING, [make_sale(**new_keys, product_brand=None)]
    )
    extend_dimensions(
        late_dimensions_df, warehouse, STREAM_KEYED_DIMENSIONS, "second", scratch
    )
    job.retry()
    job.retry()
    assert values(job.facts.read(), "seq") == {(1,): 1, (2,): 1}
    pending_history = values(job.ever_held(), "seq", "missing", "released")
    assert pending_history == {(2, "customer,store", True): 1, (3, "product", False): 1}


def test_append_job_processes_new_messages_and_rejects_lost_checkpoint(spark, tmp_path):
    send_messages(tmp_path / "topic", {1: payload()})
    job = AppendJob(
        parse_sales(read_topic_stream(spark, tmp_path), ["id"]), str(tmp_path / "job")
    )
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        send_messages(tmp_path / "topic", {2: payload()})
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.read(), "seq") == {(1,): 1, (2,): 1}
    job.checkpoint = str(tmp_path / "another checkpoint")
    with pytest.raises(RuntimeError, match="checkpoint that is gone"):
        job.catch_up()
