"""Parallel reader for a drop folder of sales CSV files, with support for multiline records.

Spark's CSV reader assigns each file to a single task when quoted fields may contain line breaks. This module reads
files as text in ordinary splits instead. A split may begin inside or outside a quoted field, so its records
are counted for both cases; a second pass over one row per split then resolves which case applies.

A line continues an open field only if the next quote in the file validly closes that field. A truncated record
therefore never corrupts other records, and results do not depend on split boundaries.

A file may also arrive as part files in a ``file_name=<name>`` directory, as written by ``partitionBy``.
The parts are read in name order as a single file.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse import folders
from tillhouse.folders import ScratchSpace
from tillhouse.functions import csv_text
from tillhouse.model import CSV_RECORDS, SALES_FILE_MARKERS, SALES_FILE_SUFFIX
from tillhouse.operators.frames import empty, alias_columns
from tillhouse.operators.sizes import (
    get_default_parallelism,
    estimate_size_bytes,
    is_broadcastable,
    estimate_parsing_tasks,
)
from tillhouse.session import temporary_settings

SALES_FILE_PATTERN = "*{" + ",".join(SALES_FILE_MARKERS) + "}*" + SALES_FILE_SUFFIX
PARTS_PREFIX = "file_name="

_SPLIT_KEY = ["path", "block", "stretch"]
# Size of the id range that monotonically_increasing_id assigns to each task.
_LINES_PER_TASK = 2**33
_TYPICAL_LINE_BYTES = 500
_CHUNKS_PER_CORE = 8
_MIN_CHUNK_LINES = 1000
# Each row of the splits table takes about 100 bytes. This many splits cover over 100 TB of input.
_MAX_BROADCAST_SPLITS = 1_000_000

# Per line or split: whether it ends inside quotes, keyed by initial quote state (True if it begins inside quotes).
_QUOTE_OPEN_COLUMNS = {False: "open_if_outside", True: "open_if_inside"}
# Per line: running counts of record starts and blank records within its split, keyed by initial quote state.
_RECORDS_STARTED_COLUMNS = {False: "started_if_outside", True: "started_if_inside"}
_BLANK_COUNT_COLUMNS = {False: "blank_if_outside", True: "blank_if_inside"}
# Per line: whether it is a complete record, keyed by initial quote state.
_STANDALONE_COLUMNS = {False: "alone_if_outside", True: "alone_if_inside"}
# Line kinds; see ``_classify_line``.
_WHOLE, _PIECE, _EDGE = "whole", "piece", "edge"


def find_sales_files(spark: SparkSession, folder: str) -> list[str]:
    if not folders.exists(spark, folder):
        raise FileNotFoundError(f"There is no drop folder at {folder}.")
    return folders.find(spark, folder, SALES_FILE_PATTERN)


def is_hidden(path: str) -> bool:
    """Return whether Spark's readers skip this file because of its name."""
    return path.rpartition("/")[2].startswith(("_", "."))


def read_sales_files(
    spark: SparkSession, folder: str, scratch: ScratchSpace, outlined: bool = False
) -> DataFrame:
    """Read the records of all sales files in a folder; the result is empty if none match. See ``read_records``."""
    return read_records(spark, find_sales_files(spark, folder), scratch, outlined)


def read_records(
    spark: SparkSession,
    paths: Sequence[str],
    scratch: ScratchSpace,
    outlined: bool = False,
) -> DataFrame:
    """Read files into ``file_name``, ``record_no`` (0 for the header), ``record_text`` and ``data_no`` columns.

    ``data_no`` numbers the non-empty data records from 1, ordered by file name and position, and is null otherwise.
    The text is shuffled once and materialized once.

    ``outlined`` adds ``is_header`` and ``data_count``, the number of non-empty data records in all files. The lines
    are then partitioned by kind, so a filter on ``is_header`` scans only the split boundary lines.
    """
    outline_columns = ["is_header", "data_count"] if outlined else []
    if not paths:
        numbering = dict.fromkeys(["data_no", "data_count"], F.lit(None).cast("bigint"))
        empty_df = empty(spark, CSV_RECORDS.schema).withColumns(
            {**numbering, "is_header": F.lit(False)}
        )
        return empty_df.select(*CSV_RECORDS.schema.names, "data_no", *outline_columns)
    counted_df = _count_record_starts(_distribute_lines(_read_lines(spark, paths)))
    kind = F.col("kind")
    lines_df = (
        _write_partitioned_by_kind(counted_df, scratch)
        if outlined
        else scratch.table(counted_df)
    )
    splits_df = scratch.table(_resolve_split_boundaries(lines_df.filter(kind == _EDGE)))
    if not is_broadcastable(splits_df) and splits_df.count() <= _MAX_BROADCAST_SPLITS:
        splits_df = F.broadcast(splits_df)
    record_count = _running_record_count(_RECORDS_STARTED_COLUMNS, "tail_lines")
    blank_count = _running_record_count(_BLANK_COUNT_COLUMNS, "tail_blanks")
    numbering = {
        "record_no": F.col("records_before") + record_count - 1,
        "data_no": F.col("data_before") + record_count - blank_count,
    }
    is_header = (kind == _EDGE) & (F.col("record_no") == 0)
    numbered_df = (
        lines_df.join(splits_df, _SPLIT_KEY)
        .withColumns(numbering)
        .withColumn("is_header", is_header)
    )

    # Only the lines of multiline records are shuffled again.
    record_key = ["file_name", *numbering, *outline_columns]
    is_standalone = _select_by_initial_quote_state(_STANDALONE_COLUMNS) | (
        F.col("cut_off") & (F.col("tail_lines") > 0)
    )
    joined_lines = F.array_join(
        F.sort_array(F.collect_list(F.struct("split_no", "line", "value"))).value, "\n"
    )
    multiline_df = (
        numbered_df.filter((kind != _WHOLE) & ~is_standalone)
        .groupBy(*record_key)
        .agg(joined_lines.alias("value"))
    )
    records_df = (
        numbered_df.filter((kind != _PIECE) & is_standalone)
        .select(*record_key, "value")
        .unionByName(multiline_df)
    )
    value = F.col("value")
    record_text = F.when(
        value.endswith("\r"), F.left(value, F.length(value) - 1)
    ).otherwise(value)
    data_no = F.when((F.col("record_no") > 0) & ~_is_blank(value), F.col("data_no"))
    return records_df.select(
        "file_name",
        "record_no",
        *alias_columns(record_text=record_text, data_no=data_no),
        *outline_columns,
    )


def _write_partitioned_by_kind(lines_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    with temporary_settings(lines_df.sparkSession, folders.CONCURRENT_WRITER_CONF):
        return scratch.partitioned_table(lines_df, "kind")


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the files in place as lines of text.

    Spark's readers skip hidden files, so each one is mounted through Hadoop ViewFs as the only part file of a
    directory named after it. The mount table exists only in this reader's options.
    """
    mount_table = f"drop-{uuid.uuid4().hex}"
    links = {}
    readable_paths = [path for path in paths if not is_hidden(path)]
    for path in filter(is_hidden, paths):
        mount_path = (
            f"/{len(links)}/{PARTS_PREFIX}{quote(path.rpartition('/')[2])}/part"
        )
        links[f"fs.viewfs.mounttable.{mount_table}.link.{mount_path}"] = (
            folders.get_qualified_uri(spark, path)
        )
        readable_paths.append(f"viewfs://{mount_table}{mount_path}")
    reader = spark.read.options(**links)
    return reader.text(
        [folders.escape_glob(path) for path in readable_paths],
        lineSep="\n",
        recursiveFileLookup=True,
    )


def _file_name(uri: Column) -> Column:
    """Extract the file name from a URI, using the ``file_name=<name>`` directory for part files."""
    segments = F.split(uri, "/")
    basename = _url_decode(F.element_at(segments, -1))
    parent = _url_decode(F.element_at(segments, -2))
    partition_value = _url_decode(F.substr(parent, F.lit(len(PARTS_PREFIX) + 1)))
    return F.when(parent.startswith(PARTS_PREFIX), partition_value).otherwise(basename)


def _url_decode(segment: Column) -> Column:
    return F.coalesce(
        F.try_url_decode(F.replace(segment, F.lit("+"), F.lit("%2B"))), segment
    )


def _distribute_lines(text_df: DataFrame) -> DataFrame:
    """Add each line's position and repartition the splits evenly for the downstream window functions.

    If Spark produces too few splits to use every core, they are subdivided into chunks of lines (``stretch``).
    """
    size_bytes = estimate_size_bytes(text_df)
    num_tasks = estimate_parsing_tasks(text_df.sparkSession, size_bytes)
    lines_per_chunk = max(
        _MIN_CHUNK_LINES,
        size_bytes
        // _TYPICAL_LINE_BYTES
        // (_CHUNKS_PER_CORE * get_default_parallelism(text_df.sparkSession)),
    )
    position_columns = alias_columns(
        path=F.col("_metadata.file_path"),
        block=F.col("_metadata.file_block_start"),
        line=F.monotonically_increasing_id(),
    )
    return (
        text_df.select(*position_columns, "value")
        .withColumn(
            "stretch",
            F.floor(F.col("line") % _LINES_PER_TASK / lines_per_chunk).cast("int"),
        )
        .withColumn("task", F.spark_partition_id() + F.col("stretch"))
        .repartitionById(num_tasks, "task")
    )


def _count_record_starts(partitioned_df: DataFrame) -> DataFrame:
    """Compute each line's quote state and running count of record starts within its split.

    The lines after a split's last quote are its tail. They are assumed to continue any open field, but are also
    counted separately in case a later split shows that the field is never closed.
    """
    value = F.col("value")
    split_window = Window.partitionBy("task", *_SPLIT_KEY).orderBy("line")
    can_continue = ~F.col("closed_ahead").eqNullSafe(False)
    in_tail = F.isnull("closed_ahead")
    still_open = F.when(
        can_continue, csv_text.ends_in_quotes(F.concat(F.lit('"'), value))
    )
    lines_df = (
        partitioned_df.withColumn("closes", csv_text.closes_quotes(value))
        .withColumn(
            "closed_ahead",
            F.coalesce(
                "closes", F.expr("lead(closes) IGNORE NULLS").over(split_window)
            ),
        )
        .withColumn(_QUOTE_OPEN_COLUMNS[False], csv_text.ends_in_quotes(value))
        .withColumn(
            _QUOTE_OPEN_COLUMNS[True],
            still_open.otherwise(F.col(_QUOTE_OPEN_COLUMNS[False])),
        )
    )
    indicators = {"tail_lines": in_tail, "tail_blanks": in_tail & _is_blank(value)}
    for in_quotes in _QUOTE_OPEN_COLUMNS:
        starts_record = ~(
            F.lag(_QUOTE_OPEN_COLUMNS[in_quotes], default=in_quotes).over(split_window)
            & can_continue
        )
        indicators |= {
            _RECORDS_STARTED_COLUMNS[in_quotes]: starts_record,
            _BLANK_COUNT_COLUMNS[in_quotes]: starts_record & _is_blank(value),
        }
    standalone_flags = {
        _STANDALONE_COLUMNS[in_quotes]: F.col(_RECORDS_STARTED_COLUMNS[in_quotes])
        & ~F.col(_QUOTE_OPEN_COLUMNS[in_quotes])
        for in_quotes in _QUOTE_OPEN_COLUMNS
    }
    running_counts = {
        name: F.count_if(name).over(_cumulative_window(split_window))
        for name in indicators
    }
    flags = {
        "is_blank": _is_blank(value),
        "is_last": F.isnull(F.lead("line").over(split_window)),
    }
    flagged_df = _propagate_quote_state(lines_df, split_window).withColumns(
        indicators | flags
    )
    return (
        flagged_df.withColumns(standalone_flags)
        .withColumns(running_counts)
        .withColumn("kind", _classify_line())
        .drop("closes", "task", "is_last")
    )


def _classify_line() -> Column:
    """Classify a line as a complete record (``_WHOLE``), a fragment (``_PIECE``) or a boundary line (``_EDGE``).

    Boundary lines are those whose classification depends on other splits, plus a split's first record and last line.
    """
    if_outside, if_inside = map(F.col, _STANDALONE_COLUMNS.values())
    return (
        F.when(
            (F.least(*_RECORDS_STARTED_COLUMNS.values()) <= 1) | F.col("is_last"), _EDGE
        )
        .when(if_outside & if_inside, _WHOLE)
        .when(~if_outside & ~if_inside & (F.col("tail_lines") == 0), _PIECE)
        .otherwise(_EDGE)
    )


def _resolve_split_boundaries(lines_df: DataFrame) -> DataFrame:
    """Return each split's initial quote state, record offsets and whether its last field is truncated (``cut_off``)."""
    state_columns = (
        *_QUOTE_OPEN_COLUMNS.values(),
        *_RECORDS_STARTED_COLUMNS.values(),
        *_BLANK_COUNT_COLUMNS.values(),
        "tail_lines",
        "tail_blanks",
    )
    last_line_aggs = [F.max_by(name, "line").alias(name) for name in state_columns]
    first_line_aggs = [
        F.min_by(name, "line").alias(name) for name in ("closed_ahead", "is_blank")
    ]
    splits_df = lines_df.groupBy(*_SPLIT_KEY).agg(
        *last_line_aggs, *first_line_aggs, _file_name(F.col("path")).alias("file_name")
    )

    file_window = Window.partitionBy("file_name").orderBy(F.length("path"), *_SPLIT_KEY)
    global_window = Window.orderBy("file_name", "split_no")
    tail_is_closed = (
        F.expr("lead(closed_ahead) IGNORE NULLS").over(file_window).eqNullSafe(True)
    )
    non_blank_count = F.col("records") - _running_record_count(
        _BLANK_COUNT_COLUMNS, "tail_blanks"
    )
    header_count = ((F.col("split_no") == 1) & ~F.col("is_blank")).cast("int")
    data_count = F.sum(non_blank_count - header_count)
    unbounded_window = global_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        "data_before": data_count.over(_cumulative_window(global_window))
        - non_blank_count,
        "data_count": data_count.over(unbounded_window),
    }
    return (
        _propagate_quote_state(splits_df, file_window)
        .withColumn("split_no", F.row_number().over(file_window))
        .withColumn(
            "begins_inside",
            F.lag(_QUOTE_OPEN_COLUMNS[False], default=False).over(file_window),
        )
        .withColumn("cut_off", F.col(_QUOTE_OPEN_COLUMNS[False]) & ~tail_is_closed)
        .withColumn(
            "records", _running_record_count(_RECORDS_STARTED_COLUMNS, "tail_lines")
        )
        .withColumn(
            "records_before",
            F.sum("records").over(_cumulative_window(file_window)) - F.col("records"),
        )
        .withColumns(totals)
        .select(
            *_SPLIT_KEY,
            "file_name",
            "split_no",
            "begins_inside",
            "cut_off",
            "records_before",
            *totals,
        )
    )


def _propagate_quote_state(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote state transitions into the cumulative state after each row.

    A transition preserves, toggles or unconditionally sets the state. The result is the most recently set state
    (or the initial state if none was set), with every toggle since then applied.
    """
    if_outside = F.col(_QUOTE_OPEN_COLUMNS[False])
    if_inside = F.col(_QUOTE_OPEN_COLUMNS[True])
    toggle_parity = F.col("_flipped")
    last_set_state = F.last(
        F.when(if_outside == if_inside, if_outside != toggle_parity), ignorenulls=True
    )
    return (
        transitions_df.withColumn(
            "_flipped",
            F.count_if(if_outside & ~if_inside).over(_cumulative_window(window)) % 2
            == 1,
        )
        .withColumn("_set", last_set_state.over(_cumulative_window(window)))
        .withColumns(
            {
                name: F.coalesce("_set", F.lit(in_quotes)) != toggle_parity
                for in_quotes, name in _QUOTE_OPEN_COLUMNS.items()
            }
        )
        .drop("_flipped", "_set")
    )


def _select_by_initial_quote_state(columns: dict[bool, str]) -> Column:
    return F.when(F.col("begins_inside"), F.col(columns[True])).otherwise(
        F.col(columns[False])
    )


def _running_record_count(count_columns: dict[bool, str], tail_column: str) -> Column:
    """Return the running record count at a line. After a truncated field, each tail line counts as a record."""
    return _select_by_initial_quote_state(count_columns) + F.when(
        F.col("cut_off"), F.col(tail_column)
    ).otherwise(0)


def _is_blank(line: Column) -> Column:
    return line.isin("", "\r")


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
