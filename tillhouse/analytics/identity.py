"""Identity resolution for customer records duplicated by a change of address, age or email."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.actions import run_concurrently
from tillhouse.folders import ScratchSpace
from tillhouse.functions.keys import is_complete
from tillhouse.functions.measures import money_sum_or_zero
from tillhouse.operators.components import connected_components, relabel
from tillhouse.operators.frames import alias_columns
from tillhouse.operators.joins import Lookup, look_up

_EMAIL_KEY = ("email",)
_NAME_LOCATION_KEY = ("first_name", "last_name", "country", "postal_code")


def resolve_identities(
    customers_df: DataFrame, sales_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Assign each customer row to an identity group by matching transitively on email or on name and location.

    Matching rows are not joined pairwise. Each row links to the lowest customer ID for each match key,
    so even a placeholder email shared by a third of all rows produces only one edge per row.
    """

    def build_min_id_lookup(match_key: Sequence[str], output_column: str) -> Lookup:
        matchable_df = customers_df.filter(
            is_complete(F.nullif(column, F.lit("")) for column in match_key)
        )
        return Lookup(
            scratch.table(
                matchable_df.groupBy(*match_key).agg(
                    F.min("customer_id").alias(output_column)
                )
            ),
            match_key,
            "left",
        )

    min_id_lookups = run_concurrently(
        customers_df.sparkSession,
        [
            partial(build_min_id_lookup, _EMAIL_KEY, "a"),
            partial(build_min_id_lookup, _NAME_LOCATION_KEY, "b"),
        ],
    )
    joined_df = look_up(
        customers_df.select("customer_id", *_EMAIL_KEY, *_NAME_LOCATION_KEY),
        *min_id_lookups,
    )
    edges_df = scratch.table(
        joined_df.select("customer_id", F.coalesce("a", "customer_id").alias("a"), "b")
    )
    initial_labels_df = edges_df.select("customer_id", F.col("a").alias("component"))
    members_df = scratch.table(
        relabel(initial_labels_df, connected_components(edges_df, scratch), "component")
    )

    spend_df = sales_df.groupBy("customer_id").agg(
        money_sum_or_zero("total_price").alias("spent")
    )
    measures = alias_columns(
        group_id=F.min("customer_id"),
        group_size=F.count("*"),
        group_spent=money_sum_or_zero("spent"),
    )
    groups_df = scratch.table(
        members_df.join(spend_df, "customer_id", "left")
        .groupBy("component")
        .agg(*measures)
    )
    return look_up(members_df, Lookup(groups_df, ["component"])).drop("component")
