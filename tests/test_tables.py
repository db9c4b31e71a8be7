import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import values
from tillhouse import folders
from tillhouse.actions import run_concurrently, with_retries
from tillhouse.folders import ScratchSpace
from tillhouse.model import BIGINT, TEXT, schema_of
from tillhouse.operators.frames import create_small_dataframe
from tillhouse.operators.numbering import assign_dense_ids
from tillhouse.sinks.tables import AppendOnlyTable, KeyedTable

SCHEMA = schema_of(key=TEXT, value=BIGINT)


def make_key_value_df(spark, rows):
    return create_small_dataframe(spark, list(rows), "key string, value bigint")


def test_append_is_idempotent_and_ignores_incomplete_writes(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path / "a [table]"), SCHEMA)
    assert table.read().count() == 0
    table.append("cut-short", make_key_value_df(spark, [("a", 0)]))
    next(Path(table.path).glob("*/*/_SUCCESS")).unlink()

    for value in (1, 2):
        AppendOnlyTable(spark, table.path, SCHEMA).append(
            "cut-short", make_key_value_df(spark, [("a", value)])
        )
    assert values(AppendOnlyTable(spark, table.path, SCHEMA).read()) == {("a", 1): 1}
    with pytest.raises(ValueError, match="named with"):
        table.append("../elsewhere", make_key_value_df(spark, []))


def test_keyed_table_upserts_match_dict_updates_across_snapshots(spark, tmp_path):
    rng, expected = random.Random(1), {}
    for version in (0, 1, 2, 5, 6, 7, 8):
        table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], fold_every=3)
        changes = {
            key: rng.choice([version, None])
            for key in rng.sample([None, "", "a", "A", "a ", "b"], 3)
        }
        table.put(version, make_key_value_df(spark, changes.items()))
        table.put(version, make_key_value_df(spark, [("replayed", 0)]))
        expected |= changes
        assert values(table.read()) == dict.fromkeys(expected.items(), 1)
    assert len(list(tmp_path.glob("snapshots/*"))) == 2
    with pytest.raises(ValueError, match="older than the table"):
        table.put(3, make_key_value_df(spark, []))


def test_compaction_rewrites_rows_once_per_level_not_per_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], fold_every=2)
    for version in range(11):
        table.put(
            version,
            make_key_value_df(
                spark, [(str(version), version), ("every time", version)]
            ),
        )
    assert set(values(table.read())) == {
        ("every time", 10),
        *((str(version), version) for version in range(11)),
    }
    snapshots_df = spark.read.parquet(*map(str, tmp_path.glob("snapshots/*/*")))
    assert snapshots_df.filter("key = '0'").count() == 3


def test_dense_ids_are_contiguous_and_follow_sort_order(spark, scratch, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = (
        spark.range(0, 3000, 1, 12)
        .filter("id < 500 or id > 999")
        .select((F.col("id") % 700).alias("value"))
    )
    unordered = assign_dense_ids(df, "n", scratch, above=2**40)
    assert sorted(row.n for row in unordered.rows.collect()) == list(
        range(2**40 + 1, 2**40 + 2501)
    )
    ordered = assign_dense_ids(df, "n", scratch, order_by=["value"])
    assert sorted(ordered.rows.collect()) == list(
        enumerate(sorted(row.value for row in df.collect()), 1)
    )
    assert (ordered.count, assign_dense_ids(df.limit(0), "n", scratch).count) == (
        2500,
        0,
    )


def test_scratch_space_removes_only_its_own_folder(spark):
    with ScratchSpace(spark) as outer:
        outer_df = outer.table(spark.range(3))
        with ScratchSpace(spark) as inner:
            inner_file = inner.table(spark.range(3)).inputFiles()[0]
        assert not folders.exists(spark, inner_file)
        assert outer_df.count() == 3


def test_write_is_retried_at_most_five_times():
    def make_flaky_write(num_failures):
        outcomes = iter([OSError("unavailable")] * num_failures + ["written"])

        def write():
            if isinstance(outcome := next(outcomes), OSError):
                raise outcome
            return outcome

        return write

    assert with_retries(make_flaky_write(5)) == "written"
    with pytest.raises(OSError):
        with_retries(make_flaky_write(6))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
