"""Tests for reading, importing and publishing files on disk. The malformed files are synthetic test data."""

import csv
import io
import json
import random
from itertools import count

import pyarrow.parquet as pq
import pytest

from tests.support import HEADER, make_csv_record, drop, count_rows_read, values
from tillhouse.folders import ScratchSpace, find
from tillhouse.plans.csv_import import (
    IMPORTED_FILES,
    IMPORTED_SALES,
    REJECTED_RECORDS,
    import_folder,
)
from tillhouse.plans.publishing import publish_folder
from tillhouse.sinks.tables import AppendOnlyTable
from tillhouse.sources.drop_folder import read_sales_files
from tillhouse.sources.stores import ParquetStore
from tillhouse.sources.topics import FolderTopic
from tillhouse.streaming.csv_watch import DropFolderStream


def read_records_by_file(spark, folder, scratch):
    records_by_file, data_row_counter = {}, count(1)
    for name, record_no, text, data_no in sorted(
        read_sales_files(spark, str(folder), scratch).collect()
    ):
        assert record_no == len(records_by_file.setdefault(name, []))
        assert data_no == (next(data_row_counter) if record_no and text else None)
        records_by_file[name].append(text)
    return records_by_file


def make_edge_case_record(rng):
    fields = [
        "".join(rng.choices('aé,"\n\r', [4, 1, 3, 3, 4, 1], k=rng.randrange(7)))
        for _ in range(3)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])).writerow(
        fields
    )
    return buffer.getvalue().removesuffix("\r\n")


@pytest.mark.parametrize("split_bytes", [37, 1000, 10**6])
def test_records_round_trip_across_split_boundaries(
    spark, tmp_path, scratch, configure, split_bytes
):
    rng = random.Random(split_bytes)
    files = {
        name: [make_edge_case_record(rng) for _ in range(150)]
        for name in ("MOCK_DATA.csv", "crlf mock_data.csv")
    }
    files["MOCK_DATA.csv"][70:70] = [
        '1,"' + "a line, without quotes\n" * 60 + '",2',
        "",
        "plain",
    ]
    drop(tmp_path, "MOCK_DATA.csv", files["MOCK_DATA.csv"])
    drop(
        tmp_path,
        "crlf mock_data.csv",
        [*files["crlf mock_data.csv"], ""],
        line_end="\r\n",
    )
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    assert read_records_by_file(spark, tmp_path, scratch) == files


def test_repartitioning_single_large_split_preserves_records(spark, tmp_path, scratch):
    rng = random.Random(2)
    records = [make_edge_case_record(rng) for _ in range(4000)]
    drop(tmp_path, "MOCK_DATA.csv", records)
    assert read_records_by_file(spark, tmp_path, scratch) == {"MOCK_DATA.csv": records}


def test_unescaped_or_unclosed_quote_affects_only_its_own_record(
    spark, tmp_path, scratch
):
    records = [
        "a,b",
        '12" bowl,1',
        "2,plain",
        '3" cup,"two\nlines"',
        '4,"cut off',
        '5,"whole"',
        "6,plain",
    ]
    drop(tmp_path, "MOCK_DATA.csv", records)
    assert read_records_by_file(spark, tmp_path, scratch) == {"MOCK_DATA.csv": records}


@pytest.mark.parametrize("split_bytes", [9, 200, 10**6])
def test_unclosed_quote_does_not_merge_records(
    spark, tmp_path, scratch, configure, split_bytes
):
    plain_records = [*(f"{i},plain" for i in range(40)), "", '40,""']
    records = [
        "a,b",
        '1,"cut off',
        *plain_records,
        '2,"sound\n\nfield"',
        '3,"cut off',
        '4,"cut off',
        *plain_records,
    ]
    files = {"MOCK_DATA.csv": records, "mock_data.csv": ["", 'closes nothing",1']}
    for name, file_records in files.items():
        drop(tmp_path, name, file_records)
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    assert read_records_by_file(spark, tmp_path, scratch) == files


@pytest.mark.parametrize("split_bytes", [10_000, 100_000, 2**27])
def test_every_record_after_an_unclosed_quote_is_published(
    spark, tmp_path, configure, split_bytes
):
    records = [
        make_csv_record(id=1),
        '2,"cut off',
        *(make_csv_record(id=i) for i in range(3, 3001)),
    ]
    drop(tmp_path / "drop", "MOCK_DATA.csv", [HEADER, *records])
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    assert publish_folder(spark, str(tmp_path / "drop"), topic) == 3000
    messages = (
        pq.read_table(topic.path, columns=["message_no", "payload"])
        .sort_by("message_no")
        .to_pylist()
    )
    assert [
        (row["message_no"], json.loads(row["payload"])["id"]) for row in messages
    ] == [(n, n) for n in range(1, 3001)]


def test_file_discovery_matches_names_and_supports_multipart_files(
    spark, tmp_path, scratch
):
    folder = tmp_path / "drop [1]"
    for name in (
        "MOCK_DATA (1+1) 100% é[x].csv",
        "MOCK_DATA mock_data.csv",
        "Mock_Data.csv",
        "MOCK_DATA.csv.bak",
    ):
        drop(folder, name, ["h", "r"])
    drop(folder / "archive", "MOCK_DATA.csv", ["h", "old"])
    drop(folder / "file_name=a%3Ab mock_data.csv", "part-9", ["h", '"spans', ""])
    drop(folder / "file_name=a%3Ab mock_data.csv", "part-10", ['parts"', "last"])
    assert read_records_by_file(spark, folder, scratch) == {
        "MOCK_DATA (1+1) 100% é[x].csv": ["h", "r"],
        "MOCK_DATA mock_data.csv": ["h", "r"],
        "a:b mock_data.csv": ["h", '"spans\nparts"', "last"],
    }


def test_missing_folder_raises(spark, tmp_path, scratch):
    with pytest.raises(FileNotFoundError, match="no drop folder"):
        read_sales_files(spark, str(tmp_path / "mistyped"), scratch)


def test_hidden_files_are_read_in_splits_without_copying(spark, tmp_path, configure):
    names = [
        "MOCK_DATA.csv",
        "_MOCK_DATA.csv",
        "_mock_data.csv",
        ".MOCK_DATA [é] ${user.name}, 1+1 #100%.csv",
    ]
    files = {name: [f'{i},"{name}\nsecond line"' for i in range(40)] for name in names}
    for name, records in files.items():
        drop(tmp_path / "a drop", name, records)
    configure({"spark.sql.files.maxPartitionBytes": 500})
    with ScratchSpace(spark) as scratch:
        assert read_records_by_file(spark, tmp_path / "a drop", scratch) == files
        scratch_files = find(spark, scratch.new_path().rpartition("/")[0], "*/[^_.]*")
        assert scratch_files and all(
            path.endswith(".parquet") for path in scratch_files
        )


def test_import_is_atomic_per_file_and_idempotent(spark, tmp_path):
    valid_record = make_csv_record(
        supplier_address='"1 Road\nGate ""B"""', store_state='""', product_color=""
    )
    drop(tmp_path / "drop", "MOCK_DATA.csv", [HEADER, valid_record, valid_record])
    drop(
        tmp_path / "drop",
        "mock_data 2.csv",
        [HEADER, valid_record, make_csv_record(sale_date="2/30/2024")],
    )
    staging = ParquetStore(spark, str(tmp_path / "staging"))
    for _ in range(2):
        report_df = import_folder(str(tmp_path / "drop"), staging)
        assert dict(report_df.select("file_name", "status").collect()) == {
            "MOCK_DATA.csv": "loaded",
            "mock_data 2.csv": "rejected",
        }
    staged = values(
        staging.read(IMPORTED_SALES),
        "file_name",
        "supplier_address",
        "store_state",
        "product_color",
    )
    assert staged == {("MOCK_DATA.csv", '1 Road\nGate "B"', "", None): 2}
    assert values(staging.read(REJECTED_RECORDS), "record_no", "column_name") == {
        (2, "sale_date"): 1
    }


def test_incremental_import_loads_each_file_once_after_a_crash(
    spark, tmp_path, monkeypatch
):
    folder = tmp_path / "drop"
    staging = ParquetStore(spark, str(tmp_path / "staging"))
    original_append = AppendOnlyTable.append
    names = ["MOCK_DATA.csv", "_MOCK_DATA 100%.csv", ".mock_data.csv"]

    def fail_on_report(table, part, rows):
        if IMPORTED_FILES.name in table.path:
            raise OSError("no space")
        original_append(table, part, rows)

    drop(folder, names[0], [HEADER, make_csv_record()])
    import_folder(str(folder), staging)
    drop(folder, names[1], [HEADER, make_csv_record()])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(AppendOnlyTable, "append", fail_on_report)
        import_folder(str(folder), staging)
    drop(folder, names[2], [HEADER, make_csv_record()])
    report_df = import_folder(str(folder), staging)
    assert (
        values(report_df, "file_name")
        == values(staging.read(IMPORTED_SALES), "file_name")
        == {(n,): 1 for n in names}
    )


def test_messages_are_numbered_by_file_name_and_position(spark, tmp_path):
    drop(tmp_path / "drop", "mock_data.csv", ["id", *map(str, range(31, 61))])
    drop(tmp_path / "drop", "MOCK_DATA (2).csv", ["id", "", *map(str, range(11, 31))])
    drop(tmp_path / "drop", "MOCK_DATA (10).csv", ["id", *map(str, range(1, 11))])
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    assert [publish_folder(spark, str(tmp_path / "drop"), topic) for _ in range(2)] == [
        60,
        60,
    ]
    messages = topic.read().orderBy("seq").collect()
    assert [row.seq for row in messages] == list(range(1, 121))
    assert [(row.message_no, json.loads(row.payload)["id"]) for row in messages] == [
        (n, n) for n in range(1, 61)
    ] * 2


def test_publishing_scans_materialized_lines_once(spark, tmp_path):
    records = [f'{i},"one line"' if i % 2 else f'{i},"two\nlines"' for i in range(600)]
    drop(tmp_path / "drop", "MOCK_DATA.csv", ["id,note", *records])
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    line_count = 901
    original_conf = spark.conf.getAll
    assert (
        2 * line_count
        <= count_rows_read(
            spark, lambda: publish_folder(spark, str(tmp_path / "drop"), topic)
        )
        < 2.1 * line_count
    )
    assert values(topic.read(), "message_no") == {(i,): 1 for i in range(1, 601)}
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("split_bytes", [37, 1000])
def test_outlined_read_adds_metadata_without_changing_records(
    spark, tmp_path, scratch, configure, split_bytes
):
    rng = random.Random(split_bytes)
    drop(tmp_path, "MOCK_DATA.csv", [make_edge_case_record(rng) for _ in range(100)])
    drop(
        tmp_path,
        "garbled mock_data.csv",
        ["".join(rng.choices('a,"\n\r', [4, 3, 2, 4, 1], k=2000))],
    )
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    records = sorted(read_sales_files(spark, str(tmp_path), scratch).collect())
    records_with_metadata = sorted(
        read_sales_files(spark, str(tmp_path), scratch, outlined=True).collect()
    )
    max_data_no = max(record.data_no or 0 for record in records)
    assert records_with_metadata == [
        (*record, record.record_no == 0, max_data_no) for record in records
    ]


@pytest.mark.parametrize("split_bytes", [5, 10**6])
def test_publishing_handles_edge_case_headers_blank_lines_and_duplicates(
    spark, tmp_path, configure, split_bytes
):
    folder = tmp_path / "drop"
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    drop(
        folder,
        "1 mock_data.csv",
        ['id,"a\nlong\n\nname"', "1,x", "", "1,x", "2", "", ""],
    )
    drop(folder, "2 mock_data.csv", ["", "nameless"])
    drop(folder, "3 mock_data.csv", ["id"])
    drop(folder, "4 mock_data.csv", [])
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    assert publish_folder(spark, str(folder), topic) == 4
    payloads = [
        json.loads(row.payload) for row in topic.read().orderBy("seq").collect()
    ]
    column = "a\nlong\n\nname"
    assert payloads == [
        {"id": 1, column: "x"},
        {"id": 1, column: "x"},
        {"id": 2, column: None},
        {"": "nameless"},
    ]


@pytest.mark.parametrize("records", [[], ["id", "", ""]])
def test_nothing_is_published_from_a_file_without_data(spark, tmp_path, records):
    drop(tmp_path / "drop", "MOCK_DATA.csv", records)
    assert (
        publish_folder(
            spark, str(tmp_path / "drop"), FolderTopic(spark, str(tmp_path / "topic"))
        )
        == 0
    )
    assert not (tmp_path / "topic").exists()


def test_nothing_is_published_if_no_file_matches(spark, tmp_path, caplog):
    drop(tmp_path / "drop", "other.csv", ["id", "1"])
    assert (
        publish_folder(
            spark, str(tmp_path / "drop"), FolderTopic(spark, str(tmp_path / "topic"))
        )
        == 0
    )
    assert not (tmp_path / "topic").exists()
    assert "Nothing sent" in caplog.text


def test_stream_imports_each_file_once_across_restarts(spark, tmp_path):
    folder = tmp_path / "drop"
    staging = ParquetStore(spark, str(tmp_path / "staging"))
    drop(
        folder / "file_name=MOCK_DATA [1].csv",
        "part-0",
        [HEADER, make_csv_record(id=1)],
    )
    drop(folder / "file_name=MOCK_DATA [1].csv", "part-1", [make_csv_record(id=2)])
    DropFolderStream(str(folder), staging, files_per_batch=1).catch_up()
    drop(folder, "resent 100% mock_data.csv", [HEADER, make_csv_record(id=1)])
    drop(folder, "short mock_data.csv", [HEADER, make_csv_record(id=3), "4,short"])
    DropFolderStream(str(folder), staging).catch_up()
    drop(folder, "_mock_data.csv", [HEADER, make_csv_record(id=5)])
    for _ in range(2):
        DropFolderStream(str(folder), staging).catch_up()
    assert values(staging.read(IMPORTED_SALES), "file_name", "id") == {
        ("MOCK_DATA [1].csv", 1): 1,
        ("MOCK_DATA [1].csv", 2): 1,
        ("resent 100% mock_data.csv", 1): 1,
        ("_mock_data.csv", 5): 1,
    }
    assert values(staging.read(IMPORTED_FILES), "status") == {
        ("loaded",): 3,
        ("rejected",): 1,
    }
