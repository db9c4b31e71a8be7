"""Audits of load side effects: duplicated or dropped sales, values coerced to null and stale suppliers.

Each audit is computed from aggregate counts, without running the join whose effect it measures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.folders import ScratchSpace
from tillhouse.functions.dates import parse_message_date
from tillhouse.functions.keys import is_complete
from tillhouse.functions.measures import MONEY, money_sum_or_zero, coalesce_zero, total
from tillhouse.model import (
    CUSTOMERS,
    FACT_DIMENSIONS,
    PRODUCTS,
    SALE_FIELDS,
    SALES,
    Dimension,
)
from tillhouse.operators import csv_records
from tillhouse.operators.frames import alias_columns
from tillhouse.operators.joins import Lookup, look_up
from tillhouse.operators.messages import (
    FACT_KEY_FIELDS,
    parse_sales,
    parse_fields,
    filter_well_formed,
)


def _audit_fanout(
    staged: DataFrame, dim: Dimension, grain_columns: list[Column | str]
) -> DataFrame:
    """Return non-null match keys shared by multiple dimension rows, with the resulting fact count and excess revenue."""
    join_key = dim.staged(dim.match_key)
    count_column = f"{dim.entity}_rows"
    return (
        staged.filter(is_complete(join_key))
        .groupBy(*grain_columns)
        .agg(
            *alias_columns(
                sales=F.count("*"), revenue=money_sum_or_zero("sale_total_price")
            )
        )
        .groupBy(*join_key)
        .agg(
            F.count("*").alias(count_column),
            *alias_columns(
                staged_rows=F.sum("sales"), revenue=money_sum_or_zero("revenue")
            ),
        )
        .filter(F.col(count_column) > 1)
        .withColumn("fact_rows", F.col("staged_rows") * F.col(count_column))
        .withColumn(
            "excess_revenue", (F.col("revenue") * (F.col(count_column) - 1)).cast(MONEY)
        )
        .drop("revenue")
    )


def audit_product_fanout(staged: DataFrame) -> DataFrame:
    """Measure fan-out from product variants, such as colours: products are unique on thirteen columns but joined on six."""
    natural_key = PRODUCTS.staged(PRODUCTS.natural_key)
    fallback_key = F.when(~is_complete(natural_key), F.col("pet_category"))
    return _audit_fanout(staged, PRODUCTS, [*natural_key, fallback_key])


def audit_customer_fanout(staged: DataFrame) -> DataFrame:
    """Measure customer fan-out: without a unique key, each sale joins to one row per postal code of its customer."""
    return _audit_fanout(staged, CUSTOMERS, CUSTOMERS.staged(CUSTOMERS.attributes))


def audit_dropped_sales(staged: DataFrame) -> DataFrame:
    """Aggregate sales and revenue by which of the five join keys contain nulls. The load drops sales with any null key."""
    null_key_flags = {
        f"no_{dim.entity}": ~is_complete(dim.staged(dim.match_key))
        for dim in FACT_DIMENSIONS
    }
    measures = alias_columns(
        staged_rows=F.count("*"), revenue=money_sum_or_zero("sale_total_price")
    )
    return staged.groupBy(*alias_columns(**null_key_flags)).agg(*measures)


def audit_duplicate_sales(sales: DataFrame) -> DataFrame:
    """Report fact rows that differ only by id, such as those from a replayed load, with their excess revenue."""
    measures = alias_columns(
        first_sale_id=F.min("sale_id"),
        last_sale_id=F.max("sale_id"),
        copies=F.count("*"),
    )
    excess_revenue = (coalesce_zero("total_price") * (F.col("copies") - 1)).cast(MONEY)
    return (
        sales.groupBy(*[name for name in SALES.schema.names if name != SALES.id_column])
        .agg(*measures)
        .filter(F.col("copies") > 1)
        .select(
            "first_sale_id",
            "last_sale_id",
            "store_id",
            "sale_date",
            "copies",
            excess_revenue.alias("excess_revenue"),
        )
    )


def reconcile_batch_and_stream(records: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Count each sales file's data records that become facts in the batch load, the streaming load, both or neither."""
    records = records.filter(csv_records.in_sales_file())
    positions = [
        F.col("positions")[name].alias(f"{name}_at") for name in FACT_KEY_FIELDS
    ]
    headers = scratch.table(
        csv_records.extract_headers(records).select(
            "file_name", "header_no", *positions
        )
    )

    stream_keys = {
        name: csv_records.cell_text_at(F.col(f"{name}_at")) for name in FACT_KEY_FIELDS
    }
    stream_keys["sale_date"] = parse_message_date(stream_keys["sale_date"])
    batch_keys = [name for dim in FACT_DIMENSIONS for name in dim.staged(dim.match_key)]
    is_data_record = F.col("record_no") != F.col("header_no")
    record_flags = csv_records.validate_records(
        look_up(records, Lookup(headers, ["file_name"]))
    ).select(
        "file_name",
        *alias_columns(
            invalid=is_data_record & F.isnotnull("reason"),
            batch=is_data_record & is_complete(batch_keys),
            stream=is_data_record
            & F.col("is_sound")
            & is_complete(stream_keys.values()),
        ),
    )

    def count_if_file_valid(condition: Column) -> Column:
        return F.when(F.count_if("invalid") == 0, F.count_if(condition)).otherwise(0)

    record_count = F.count("*") - 1
    stream_count = F.count_if("stream")
    batch_count = count_if_file_valid(F.col("batch"))
    overlap_count = count_if_file_valid(F.col("batch") & F.col("stream"))
    return record_flags.groupBy("file_name").agg(
        *alias_columns(
            data_records=record_count,
            in_both=overlap_count,
            batch_only=batch_count - overlap_count,
            stream_only=stream_count - overlap_count,
            in_neither=record_count - batch_count - stream_count + overlap_count,
        )
    )


def audit_coercions(messages: DataFrame) -> DataFrame:
    """Count the values of each numeric or date field that are absent, empty, parsed or silently coerced to null."""
    field_names = [field.name for field in SALE_FIELDS if not field.is_text]

    def count_outcomes(name: str) -> Column:
        raw_value = F.get("texts", field_names.index(name))
        present_count = F.count(raw_value)
        empty_count = F.count_if(raw_value == "")
        parsed_count = F.count(name)
        return F.struct(
            *alias_columns(
                field_name=F.lit(name),
                absent=F.count("*") - present_count,
                empty=empty_count,
                parsed=parsed_count,
                failed=present_count - empty_count - parsed_count,
            )
        )

    counts = filter_well_formed(parse_fields(messages, field_names)).agg(
        F.array(*map(count_outcomes, field_names)).alias("fields")
    )
    return counts.select(F.inline("fields"))


def audit_stale_suppliers(messages: DataFrame) -> DataFrame:
    """Report products whose latest supplier differs from the first (which the streaming load keeps) and the affected sales."""
    product_key = PRODUCTS.staged(PRODUCTS.stream_key)
    per_supplier = (
        parse_sales(messages, [*product_key, "supplier_name", "sale_total_price"])
        .filter(is_complete(product_key))
        .groupBy(*product_key, "supplier_name")
        .agg(
            *alias_columns(
                first_seq=F.min("seq"),
                last_seq=F.max("seq"),
                sales=F.count("*"),
                revenue=money_sum_or_zero("sale_total_price"),
            )
        )
    )
    per_product = per_supplier.groupBy(*product_key).agg(
        *alias_columns(
            stored_supplier=F.min_by("supplier_name", "first_seq"),
            latest_supplier=F.max_by("supplier_name", "last_seq"),
            messages=total("sales"),
            other_supplier_messages=total("sales") - F.min_by("sales", "first_seq"),
            other_supplier_revenue=(
                money_sum_or_zero("revenue") - F.min_by("revenue", "first_seq")
            ).cast(MONEY),
        )
    )
    return per_product.filter(
        ~F.col("stored_supplier").eqNullSafe(F.col("latest_supplier"))
    )
