"""Mix sources to target weights on a low-discrepancy schedule, using only built-in DataFrame functions.

Each source's documents are shuffled, repeated as needed to reach its target, and split into blocks with a fixed word
count. The blocks of all sources are numbered consecutively, so each source covers an interval proportional to its
target. The van der Corput sequence visits every point in the combined range once. Slot ``i`` of the mix is assigned to
the source whose interval contains the ``i``-th point, and a source's ``k``-th slot holds its ``k``-th block. As a
result, both the whole mix and every contiguous run of slots match the target proportions to within a few blocks.

No source is ever sorted or ranked in a single task: a slot's rank is computed arithmetically from its point, and
running totals are computed within range partitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.folders import ScratchSpace, materialize_result
from tillhouse.llm.columns import has_duplicates, unused_column_name
from tillhouse.operators.frames import alias_columns
from tillhouse.operators.sizes import get_shuffle_partitions

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_PIECE_COLUMNS = (
    "slot",
    "position",
    "doc_id",
    "source",
    "epoch",
    "first_word",
    "words",
    "size",
    "content",
    "row",
)


class MixPlan(NamedTuple):
    """A mix plan, stored as two materialized tables.

    ``documents`` has one row per input row: ``doc_id``, ``size``, ``source_size``, the source's ``target``, the number
    of words ``taken``, and ``source``. ``pieces`` describes the contents of each ``slot``: a piece starts at
    ``position`` and holds ``words`` words of a document, beginning at ``first_word``, from one ``epoch`` of its
    ``source``. The ``content`` hash distinguishes documents that share an id.
    """

    documents: DataFrame
    pieces: DataFrame


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count, allocated to each ``source`` by ``weight``.

    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed to the other
    sources by weight. Each source contributes its target, rounded to whole words; its last block may be partial and
    end mid-document.

    A null source is treated like any other. Sources without a positive weight contribute nothing, and multiple weights
    for a source are summed. Null or empty texts have size 0 and are not sampled; long texts span multiple blocks. Every
    row counts as a document regardless of its id, including duplicate rows. Ties in the shuffle order are broken by id
    and content, so the same seed gives the same mix on any cluster. Other columns are not read.
    """
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("long")
    metadata_cols = alias_columns(
        key=_source_key(),
        content=_content_hash(),
        size=word_count,
        row=F.monotonically_increasing_id(),
    )
    with ScratchSpace(documents.sparkSession) as scratch:
        doc_metadata = scratch.table(
            documents.select("doc_id", "source", *metadata_cols)
        )
        sources = _with_targets(doc_metadata, weights, budget, max_epochs, scratch)
        quota = F.least(
            F.round("target"), F.floor(F.col("source_size") * max_epochs)
        ).cast("long")
        sources = sources.withColumn("quota", quota).withColumn(
            "blocks", F.ceil(F.col("quota") / block_words)
        )

        copies = scratch.table(_shuffled_copies(doc_metadata, sources, seed, scratch))
        blocks = _split_into_blocks(copies.filter("taken > 0"), block_words)
        pieces = materialize_result(
            blocks.join(schedule_blocks(sources, scratch), ["key", "block"]).select(
                *_PIECE_COLUMNS
            ),
            "mix-pieces",
        )

        words_per_row = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
        report = (
            copies.filter("epoch = 0")
            .drop("taken")
            .join(words_per_row, "row", "left")
            .fillna({"taken": 0})
        )
        report = report.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )
        return MixPlan(materialize_result(report, "mix-documents"), pieces.drop("row"))


def apply_mix(documents: DataFrame, mix: MixPlan) -> DataFrame:
    """Return whole documents with all their columns, ordered and repeated according to the mix plan.

    A document is positioned by its middle word, so a source's last document is included if most of it was sampled.
    Slots have equal word counts, so equal slot ranges give balanced partitions without a sampling pass over the texts.
    Unless there are duplicate ids, the texts are sorted only once, within those partitions.
    """
    sort_col = unused_column_name(documents.columns)
    join_key = unused_column_name(documents.columns) + "_key"
    midpoint_offset = F.floor(F.col("size") / 2) - F.col("first_word")
    occurrences = mix.pieces.filter(
        (midpoint_offset >= 0) & (midpoint_offset < F.col("words"))
    )
    occurrences = occurrences.select(
        F.struct("doc_id", "content").alias(join_key),
        F.struct("slot", "position").alias(sort_col),
    )
    keyed_docs = documents.withColumn(
        join_key,
        F.struct(F.col("doc_id").alias("doc_id"), _content_hash().alias("content")),
    )
    if has_duplicates(mix.documents, "doc_id"):
        scheduled_docs = keyed_docs.dropDuplicates([join_key]).join(
            occurrences, join_key
        )
    else:
        scheduled_docs = keyed_docs.join(occurrences.hint("shuffle_hash"), join_key)

    n_slots = (mix.pieces.agg(F.max("slot")).first()[0] or 0) + 1
    n_partitions = get_shuffle_partitions(documents.sparkSession)
    partition_id = F.expr(
        f"CAST({sort_col}.slot * {n_partitions} DIV {n_slots} AS INT)"
    )
    return (
        scheduled_docs.repartitionById(n_partitions, partition_id)
        .sortWithinPartitions(sort_col)
        .drop(join_key, sort_col)
    )


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with null last."""
    sources = (
        documents.select("source")
        .distinct()
        .withColumns({"key": _source_key(), "one": F.lit(1)})
    )
    with ScratchSpace(documents.sparkSession) as scratch:
        ranked = _with_running_total(sources, "one", ["key"], scratch)
        weight = F.get(
            F.lit([float(weight) for weight in cycle]),
            (F.col("before") % len(cycle)).cast("int"),
        )
        return materialize_result(
            ranked.select("source", weight.alias("weight")), "mix-weights"
        )


def schedule_blocks(sources: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Assign a ``slot`` to each ``block`` (both zero-based), given each source's ``key`` and number of ``blocks``."""
    sources = sources.filter("blocks > 0").select("key", "blocks")
    n_slots, n_sources = sources.agg(
        F.coalesce(F.sum("blocks"), F.lit(0)), F.count("*")
    ).first()
    n_bits = max(n_slots - 1, 1).bit_length()
    # Match points to intervals with a binned range join. Cells are small enough to overlap few intervals on average.
    cell_size = min(math.isqrt(n_slots), n_slots // max(n_sources, 1)) + 1

    start = F.col("before")
    end = F.col("before") + F.col("blocks")
    point = F.col("point")
    cells = F.sequence(F.floor(start / cell_size), F.floor((end - 1) / cell_size))
    intervals = _with_running_total(sources, "blocks", ["key"], scratch).withColumn(
        "cell", F.explode(cells)
    )
    bit_reversed_id = sum(
        F.shiftleft(F.getbit("id", F.lit(bit)).cast("long"), n_bits - 1 - bit)
        for bit in range(n_bits)
    )
    points = (
        sources.sparkSession.range(2**n_bits)
        .select(bit_reversed_id.alias("point"))
        .filter(point < n_slots)
    )
    candidates = points.withColumn("cell", F.floor(point / cell_size)).join(
        intervals, "cell"
    )
    block = _van_der_corput_rank(point, end, n_bits) - _van_der_corput_rank(
        point, start, n_bits
    )
    slot = _van_der_corput_rank(point, F.lit(n_slots), n_bits)
    return candidates.filter((start <= point) & (point < end)).select(
        "key", *alias_columns(block=block, slot=slot)
    )


def _van_der_corput_rank(point: Column, limit: Column, n_bits: int) -> Column:
    """Count the points below ``limit`` that precede ``point`` in the van der Corput sequence.

    An earlier point has a 0 in the lowest bit in which the two differ. So for each set bit, count the numbers
    below the limit that have a 0 in that position and the same lower bits.
    """
    return sum(
        F.getbit(point, F.lit(bit))
        * F.shiftright(
            limit - point.bitwiseAND(2**bit - 1) + (2 ** (bit + 1) - 1), bit + 1
        )
        for bit in range(n_bits)
    )


def _source_key() -> Column:
    """Build a non-null join key for ``source`` that preserves its sort order, with null last."""
    return F.coalesce(F.concat(F.lit("a"), F.col("source").cast("string")), F.lit("b"))


def _content_hash() -> Column:
    return F.xxhash64(_source_key(), "text")


def _with_targets(
    doc_metadata: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target``, scaling up the weights until the budget is allocated (water-filling)."""
    valid_weights = weights.filter(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    source_weights = valid_weights.groupBy(_source_key().alias("key")).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    source_sizes = doc_metadata.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = scratch.table(
        source_sizes.join(source_weights, "key", "left").fillna({"weight": 0.0})
    )

    cap = F.col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale >= cap
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.select(
                "key",
                "source_size",
                F.least(cap, F.col("weight") * scale).alias("target"),
            )
        scale = next_scale


def _shuffled_copies(
    doc_metadata: DataFrame, sources: DataFrame, seed: int, scratch: ScratchSpace
) -> DataFrame:
    """Replicate and shuffle rows per ``epoch``, adding ``before`` (word offset in the source) and ``taken`` (words sampled)."""
    n_epochs = (
        sources.agg(F.max(F.ceil(F.try_divide("quota", "source_size")))).first()[0] or 1
    )
    copies = doc_metadata.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(n_epochs - 1)))
    )
    copies = copies.withColumn(
        "lot", F.xxhash64(F.lit(seed), "epoch", "doc_id", "content")
    )
    with_offsets = _with_running_total(
        copies,
        "size",
        ["key", "epoch", "lot", "doc_id", "content", "row"],
        scratch,
        sources,
    )
    return with_offsets.withColumn(
        "taken", F.least("size", F.col("quota") - F.col("before"))
    ).drop("lot", "quota", "blocks")


def _split_into_blocks(copies: DataFrame, block_words: int) -> DataFrame:
    start = F.col("before")
    end = F.col("before") + F.col("taken")
    blocks = F.sequence(F.floor(start / block_words), F.floor((end - 1) / block_words))
    block_start = F.col("block") * block_words
    piece_start = F.greatest(start, block_start)
    piece_end = F.least(end, block_start + block_words)
    piece_cols = {
        "position": piece_start - block_start,
        "first_word": piece_start - start,
        "words": piece_end - piece_start,
    }
    return copies.withColumn("block", F.explode(blocks)).withColumns(piece_cols)


def _with_running_total(
    df: DataFrame,
    value_col: str,
    order_cols: list[str],
    scratch: ScratchSpace,
    sources: DataFrame | None = None,
) -> DataFrame:
    """Add ``before``, the sum of ``value_col`` over all preceding rows, computed using range partitioning.

    If ``sources`` is given, the total restarts at 0 for each ``key``, and the matching ``sources`` row is joined in.
    """
    group_cols = [] if sources is None else ["key"]
    partitioned = scratch.table(
        df.repartitionByRange(*order_cols).withColumn("range", F.spark_partition_id())
    )
    partition_totals = partitioned.groupBy("range", *group_cols).agg(
        F.sum(value_col).alias("total")
    )
    # This window stays small: it has at most one row per range partition.
    preceding_total = F.sum("total").over(
        Window.partitionBy(*group_cols).orderBy("range")
    ) - F.col("total")
    offsets = partition_totals.select(
        "range", *group_cols, preceding_total.alias("before")
    )
    window = (
        Window.partitionBy("range", *group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = partitioned.join(
        offsets if sources is None else offsets.join(sources, group_cols),
        ["range", *group_cols],
    )
    return joined.withColumn(
        "before", F.col("before") + F.sum(value_col).over(window) - F.col(value_col)
    ).drop("range")
