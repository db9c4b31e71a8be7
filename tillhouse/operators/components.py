"""Connected components by randomised contraction.

Each iteration merges every node into the lowest-ranked node among itself and its neighbours. With a new
pseudo-random ranking, this shrinks any graph, including long chains, by a constant fraction, so it takes
O(log n) progressively cheaper iterations (Boegeholz, Brand and Todor, ICDE 2020). Each ranking is reused for
a few iterations: a high-degree node takes the lowest rank in its neighbourhood in the first, so all its leaves
merge into it in the second. Neighbours are only aggregated or joined, never collected into a list.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.folders import ScratchSpace
from tillhouse.operators.frames import alias_columns
from tillhouse.operators.joins import Lookup, look_up

_STEPS_PER_RANKING = 4


def connected_components(
    edges_df: DataFrame,
    scratch: ScratchSpace,
    finalize: Callable[[DataFrame], DataFrame] | None = None,
    edge_threshold: int = 0,
) -> DataFrame:
    """Return the ``component`` of every ``node`` connected to another node by an edge (``a``, ``b``).

    A component is identified by one of its nodes. The last iterations do little work each, so ``finalize``
    can replace them: it receives the edges once at most ``edge_threshold`` remain, and labels their nodes.
    """
    remaining_df = scratch.table(_normalize_edges(edges_df))
    mappings = []
    while remaining_df.count() > edge_threshold:
        mapping_df = scratch.table(
            _choose_leaders(remaining_df, seed=len(mappings) // _STEPS_PER_RANKING)
        )
        remaining_df = scratch.table(
            _normalize_edges(relabel(remaining_df, mapping_df, "a", "b"))
        )
        mappings.append(mapping_df)
    if finalize:
        mappings.append(scratch.table(finalize(remaining_df)))

    labels_df = mappings.pop() if mappings else remaining_df.toDF("node", "component")
    for mapping_df in reversed(mappings):
        labels_df = scratch.table(relabel(mapping_df, labels_df, "component"))
    return labels_df


def relabel(df: DataFrame, labels_df: DataFrame, *columns: str) -> DataFrame:
    """Replace node ids in ``columns`` with their component ids, leaving unlabelled nodes unchanged."""
    labels_df = labels_df.select("node", "component")
    joined_df = look_up(
        df,
        *[
            Lookup(labels_df.toDF(name, f"_{name}_label"), [name], "left")
            for name in columns
        ],
    )
    return joined_df.withColumns(
        {name: F.coalesce(f"_{name}_label", name) for name in columns}
    ).select(*df.columns)


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    no_self_loops_df = edges_df.filter(F.col("a") != F.col("b"))
    return no_self_loops_df.select(
        *alias_columns(a=F.least("a", "b"), b=F.greatest("a", "b"))
    ).distinct()


def _choose_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    rank_a = F.xxhash64(F.lit(seed), "a")
    rank_b = F.xxhash64(F.lit(seed), "b")
    candidate_cols = alias_columns(
        node=F.explode(F.array("a", "b")),
        leader=F.when(rank_a <= rank_b, F.col("a")).otherwise(F.col("b")),
        rank=F.least(rank_a, rank_b),
    )
    return (
        edges_df.select(*candidate_cols)
        .groupBy("node")
        .agg(F.min_by("leader", "rank").alias("component"))
    )
