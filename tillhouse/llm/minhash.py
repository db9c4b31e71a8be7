"""Near-duplicate detection with MinHash LSH, without enumerating all pairs within a group.

1. Compute a MinHash signature for each text and split it into bands. Texts with identical shingle sets are
   deduplicated and represented by their smallest id.
2. Texts that match in a band share a bucket. Each bucket yields a star graph of candidate pairs: its smallest id
   paired with every other member. Pairs are verified on the full shingle sets, and the connected components of the
   resulting edges form groups.
3. If a bucket's other members still span several groups, an edge between two of them may have been missed. An overlap
   count prunes members that share too few shingles with all other groups combined, such as those that only share
   boilerplate. Each remaining member outside the bucket's largest group becomes the centre of another star, processed
   in tiles of bounded size.

The resulting groups are identical to those from an all-pairs comparison within every bucket.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.folders import ScratchSpace, materialize_result
from tillhouse.llm.arrays import from_lists, reduce_rows, mix64, to_list_array
from tillhouse.llm.batches import Fields, add_text_features, make_batch_udf
from tillhouse.llm.clusters import MAX_EDGES_PER_TASK, clusters, with_component_ids
from tillhouse.llm.columns import clean_text, has_duplicates, unused_column_name
from tillhouse.llm.shingles import (
    hash_bands,
    is_similar,
    find_star_edges,
    build_probe_orders,
    build_shingle_sets,
    compute_signatures,
)
from tillhouse.operators.components import relabel
from tillhouse.operators.frames import alias_columns, union_all
from tillhouse.operators.joins import Lookup, look_up

_FINGERPRINT_COLUMNS = ["set_high", "set_low"]


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity and LSH settings for near-duplicate detection.

    With the default bands, two texts with Jaccard similarity 0.8 share a bucket with probability 0.9999.
    The last three settings limit memory use and never affect the result: the number of shingles on each side of a
    tile, the maximum number of ids to broadcast to avoid shuffling the texts, and the number of edges merged per task.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows_per_band: int = 6
    tile_shingles: int = 2**17
    broadcast_ids: int = 1_000_000
    task_links: int = MAX_EDGES_PER_TASK

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def find_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    Two texts are connected if the Jaccard similarity of their shingle sets is at or above the threshold. The component
    id is the smallest id in the connected component, and that document is kept. Texts are never truncated. Null or
    empty texts have no shingles and match nothing. Rows with a null id also match nothing and are kept. Rows that
    share an id are treated as one document with the edges of all its texts. Other columns are not read.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    with ScratchSpace(documents.sparkSession) as scratch:
        hashed_docs = scratch.table(_compute_lsh_buckets(documents, settings))
        distinct_sets, duplicate_edges = _deduplicate_shingle_sets(hashed_docs, scratch)
        members = _bucket_members(distinct_sets, scratch)
        candidate_pairs = scratch.table(members.select("centre", "node").distinct())
        shingles = _compute_candidate_shingles(
            documents, candidate_pairs, settings, scratch
        )
        star_edges = scratch.table(
            _verify_candidate_pairs(candidate_pairs, shingles, settings)
        )

        groups = clusters(star_edges, scratch, settings.task_links)
        candidates = _filter_by_shingle_overlap(
            _filter_multi_group_buckets(members, groups, scratch),
            shingles,
            settings,
            scratch,
        )
        edges = union_all(
            [
                duplicate_edges,
                star_edges,
                _find_cross_group_edges(candidates, shingles, settings, scratch),
            ]
        )
        shingle_counts = hashed_docs.select("doc_id", "n_shingles")
        return materialize_result(
            with_component_ids(
                shingle_counts, "doc_id", edges, scratch, settings.task_links
            ),
            "near-duplicates",
        )


def drop_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates``, with all their columns and one row per non-null id.

    Unless there are duplicate ids, the texts are never sorted: they are filtered by a shuffle hash join on the kept ids.
    """
    components = find_near_duplicates(documents, settings).dropna(subset="doc_id")
    kept_ids = components.filter("kept").select("doc_id").distinct()
    unique_docs = (
        _deduplicate_by_id(documents)
        if has_duplicates(components, "doc_id")
        else documents
    )
    kept_docs = unique_docs.join(
        kept_ids.hint("shuffle_hash"),
        unique_docs["doc_id"] == kept_ids["doc_id"],
        "left_semi",
    )
    return kept_docs.union(documents.filter(F.col("doc_id").isNull()))


def _deduplicate_by_id(documents: DataFrame) -> DataFrame:
    rank_col = unused_column_name(documents.columns)
    ranked = documents.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("text"))),
    )
    return ranked.filter(F.col(rank_col) == 1).drop(rank_col)


def _compute_lsh_buckets(documents: DataFrame, settings: MinHashSettings) -> DataFrame:
    probe_orders = build_probe_orders(settings.bands * settings.rows_per_band)

    def hash_batch(strings: pa.Array) -> Fields:
        shingles, offsets = build_shingle_sets(strings, settings.shingle_words)
        bucket_keys = hash_bands(
            compute_signatures(shingles, offsets, probe_orders), settings.bands
        )
        return {
            "n_shingles": np.diff(offsets),
            "set_high": reduce_rows(np.add, shingles.view(np.int64), offsets),
            "set_low": reduce_rows(np.add, mix64(shingles).view(np.int64), offsets),
            "buckets": to_list_array(
                bucket_keys.ravel().view(np.int64),
                np.arange(len(offsets)) * settings.bands,
            ),
        }

    return add_text_features(
        documents,
        hash_batch,
        "n_shingles long, set_high long, set_low long, buckets array<long>",
    ).drop("text")


def _deduplicate_shingle_sets(
    hashed_docs: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return one ``node`` with its ``buckets`` per distinct shingle set, and the edges to its exact duplicates."""
    valid_docs = hashed_docs.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    duplicates = (
        valid_docs.groupBy(*_FINGERPRINT_COLUMNS)
        .agg(*alias_columns(node=F.min("doc_id"), copies=F.count("*")))
        .filter("copies > 1")
    )
    duplicate_lookup = Lookup(
        scratch.table(duplicates.drop("copies")), _FINGERPRINT_COLUMNS, "left"
    )
    resolved = look_up(valid_docs, duplicate_lookup)
    distinct_sets = resolved.filter("node IS NULL OR node = doc_id").select(
        F.col("doc_id").alias("node"), "buckets"
    )
    edges = look_up(
        valid_docs.select("doc_id", *_FINGERPRINT_COLUMNS),
        duplicate_lookup._replace(how="inner"),
    )
    return scratch.table(distinct_sets), edges.select(
        *alias_columns(a=F.col("node"), b=F.col("doc_id"))
    )


def _bucket_members(distinct_sets: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Pair the smallest id in each ``bucket``, as ``centre``, with every other ``node`` in that bucket."""
    entries = distinct_sets.select(F.explode("buckets").alias("bucket"), "node")
    bounds = entries.groupBy("bucket").agg(
        *alias_columns(centre=F.min("node"), last=F.max("node"))
    )
    shared_buckets = scratch.table(bounds.filter("centre < last").drop("last"))
    return scratch.table(
        look_up(entries, Lookup(shared_buckets, ["bucket"])).filter("node != centre")
    )


def _compute_candidate_shingles(
    documents: DataFrame,
    pairs: DataFrame,
    settings: MinHashSettings,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute the shingle set of each ``node`` in a candidate pair. Rereading the texts avoids storing every document's set."""

    def shingle_batch(strings: pa.Array) -> pa.Array:
        shingles, offsets = build_shingle_sets(strings, settings.shingle_words)
        return to_list_array(shingles.view(np.int64), offsets)

    ids = scratch.table(
        pairs.select(F.explode(F.array("centre", "node")).alias("doc_id")).distinct()
    )
    candidate_docs = documents.join(
        F.broadcast(ids) if ids.count() <= settings.broadcast_ids else ids, "doc_id"
    ).distinct()
    shingles = make_batch_udf(shingle_batch, "array<long>")(clean_text("text"))
    return scratch.table(
        candidate_docs.select(*alias_columns(node=F.col("doc_id"), shingles=shingles))
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingles: DataFrame, settings: MinHashSettings
) -> DataFrame:
    def compare_batch(batch: pa.StructArray) -> np.ndarray:
        (left, left_offsets), (right, right_offsets) = map(from_lists, batch.flatten())
        left, right = left.view(np.uint64), right.view(np.uint64)
        intersection_sizes = [
            np.count_nonzero(
                left[a:b].take(left[a:b].searchsorted(right[c:d]), mode="clip")
                == right[c:d]
            )
            for (a, b), (c, d) in zip(
                pairwise(left_offsets.tolist()), pairwise(right_offsets.tolist())
            )
        ]
        return is_similar(
            np.array(intersection_sizes),
            np.diff(left_offsets),
            np.diff(right_offsets),
            settings.exact_threshold,
        )

    shingle_pairs = look_up(
        pairs,
        Lookup(shingles, ["node"]),
        Lookup(shingles.toDF("centre", "centre_shingles"), ["centre"]),
    )
    meets_threshold = make_batch_udf(compare_batch, "boolean", slice_bytes=None)(
        F.struct("centre_shingles", "shingles")
    )
    return shingle_pairs.filter(meets_threshold).select(
        *alias_columns(a=F.col("centre"), b=F.col("node"))
    )


def _filter_multi_group_buckets(
    members: DataFrame, groups: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add each member's ``group`` and keep only the buckets whose members span multiple groups."""
    labelled_members = scratch.table(
        relabel(
            members.select("bucket", "node", F.col("node").alias("group")),
            groups,
            "group",
        )
    )
    return scratch.table(
        look_up(
            labelled_members,
            Lookup(
                scratch.table(_find_cross_group_keys(labelled_members, "bucket")),
                ["bucket"],
            ),
        )
    )


def _filter_by_shingle_overlap(
    members: DataFrame,
    shingles: DataFrame,
    settings: MinHashSettings,
    scratch: ScratchSpace,
) -> DataFrame:
    """Keep members that share enough shingles with other groups to possibly match, and add their set ``size``."""
    shingle_sets = members.select("node", "group").distinct().join(shingles, "node")
    entries = scratch.table(shingle_sets).select(
        "node",
        "group",
        *alias_columns(
            size=F.size("shingles").cast("long"), shingle=F.explode("shingles")
        ),
    )
    shared_shingles = look_up(
        entries.drop("group"),
        Lookup(scratch.table(_find_cross_group_keys(entries, "shingle")), ["shingle"]),
    )
    overlap_counts = shared_shingles.groupBy("node", "size").count()
    threshold = settings.exact_threshold
    candidates = overlap_counts.filter(
        F.col("count") * threshold.denominator >= F.col("size") * threshold.numerator
    )
    return scratch.table(members.join(candidates.drop("count"), "node").distinct())


def _find_cross_group_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur in more than one ``group``."""
    return (
        df.groupBy(key)
        .agg((F.min("group") < F.max("group")).alias("split"))
        .filter("split")
        .select(key)
    )


def _find_cross_group_edges(
    candidates: DataFrame,
    shingles: DataFrame,
    settings: MinHashSettings,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find edges between groups, using tiles that each compare a slice of a bucket's centres with a slice of its members."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingle_sets = from_lists(tile["shingles"].combine_chunks())
        centre_indices = np.flatnonzero(tile["is_centre"].to_numpy())
        edges = find_star_edges(
            *shingle_sets,
            tile["group"].to_numpy(),
            centre_indices,
            settings.exact_threshold,
        )
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
        )

    group_sizes = candidates.groupBy("bucket", "group").agg(
        F.sum("size").alias("volume")
    )
    n_centre_shingles = F.sum("volume") - F.max("volume")
    # A few centres are cheap to replicate, so split their bucket into more, smaller tiles to reduce skew.
    shingles_per_column = F.least(
        F.greatest(4 * n_centre_shingles, F.lit(settings.tile_shingles / 8)),
        F.lit(settings.tile_shingles),
    )
    grids = group_sizes.groupBy("bucket").agg(
        *alias_columns(
            main_group=F.max_by("group", "volume"),
            height=F.ceil(n_centre_shingles / settings.tile_shingles),
            width=F.ceil(F.sum("volume") / shingles_per_column),
        )
    )
    grid_members = look_up(
        candidates, Lookup(scratch.table(grids.filter("height > 0")), ["bucket"])
    ).join(shingles, "node")

    outside_main_group = F.col("group") != F.col("main_group")
    tile_row = F.pmod(F.xxhash64("node"), "height")
    tile_column = F.pmod(F.xxhash64("node", "bucket"), "width")
    member_tiles = F.transform(
        F.sequence(F.lit(0), F.col("height") - 1),
        lambda row: row * F.col("width") + tile_column,
    )
    centre_tiles = F.sequence(
        tile_row * F.col("width"), (tile_row + 1) * F.col("width") - 1
    )
    tile_ids = F.when(
        outside_main_group, F.array_union(member_tiles, centre_tiles)
    ).otherwise(member_tiles)
    tiled = grid_members.withColumn("tile", F.explode(tile_ids))
    is_centre = outside_main_group & (F.expr("tile DIV width") == tile_row)
    tiled = tiled.select(
        "bucket", "tile", "group", "shingles", is_centre.alias("is_centre")
    )
    return tiled.groupBy("bucket", "tile").applyInArrow(
        find_tile_edges, "a long, b long"
    )
