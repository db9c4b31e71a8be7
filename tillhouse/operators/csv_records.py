"""Convert CSV records (``file_name``, ``record_no``, ``record_text``) to staged sales or messages.

Batch loads map fields by position and validate strictly. Publishing maps them by header name and is lenient.
A file's header is the record with the lowest ``record_no``.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import csv_text, json_text
from tillhouse.functions.binding import let
from tillhouse.functions.measures import MONEY, coalesce_zero
from tillhouse.model import SALE_COLUMNS, SALE_FIELDS
from tillhouse.operators.frames import alias_columns, with_columns_evaluated_once
from tillhouse.operators.joins import Lookup, look_up

# Numeric values in these fields are published as JSON numbers; all others are published as strings.
NUMBER_FIELDS = (
    "id",
    "customer_age",
    "product_price",
    "product_quantity",
    "sale_quantity",
    "sale_total_price",
    "product_weight",
    "product_rating",
    "product_reviews",
)


def in_sales_file() -> Column:
    return csv_text.is_sales_file(F.col("file_name"))


def with_parsed_cells(records_df: DataFrame) -> DataFrame:
    """Add ``is_sound`` (whether the quoting is well-formed) and ``cells`` (the parsed fields)."""
    flagged_df = records_df.withColumn(
        "is_sound", csv_text.is_sound(F.col("record_text"))
    )
    return with_columns_evaluated_once(flagged_df, cells=_parse_cells())


@cache
def _parse_cells() -> Column:
    text = F.col("record_text")
    return F.coalesce(
        F.when(
            F.col("is_sound"), csv_text.parse_well_formed_record(text, len(SALE_FIELDS))
        ),
        csv_text.cells(text),
    )


def validate_records(records_df: DataFrame) -> DataFrame:
    """Add the 50 typed fields, mapped by position, and a rejection ``reason`` for invalid records.

    The reason is 'shape' for malformed quoting, invalid UTF-8 or a wrong field count. Otherwise it is
    'value', and ``column_name`` is the first invalid field. Headers are validated like any other record
    to avoid a join here; downstream steps exclude them.
    """
    has_valid_shape = (
        F.col("is_sound")
        & (F.size("cells") == len(SALE_FIELDS))
        & F.is_valid_utf8("record_text")
    )
    typed_cols, first_invalid_field = _build_field_parsers()
    parsed_df = with_columns_evaluated_once(
        with_parsed_cells(records_df).withColumns(typed_cols),
        in_shape=has_valid_shape,
        first_unfit=first_invalid_field,
    )
    error_cols = {
        "reason": F.when(~F.col("in_shape"), "shape").when(
            F.isnotnull("first_unfit"), "value"
        ),
        "column_name": F.when(F.col("in_shape"), F.col("first_unfit")),
    }
    return parsed_df.withColumns(error_cols).drop("in_shape", "first_unfit")


@cache
def _build_field_parsers() -> tuple[dict[str, Column], Column]:
    """Build expressions for each typed field and for the name of the first field that fails to cast."""
    cells = F.col("cells")
    typed_cols = {
        field.name: csv_text.cast_cell(F.get(cells, i), field)
        for i, field in enumerate(SALE_FIELDS)
    }
    cast_failures = F.zip_with(
        F.array(*map(F.isnull, SALE_COLUMNS)),
        cells,
        lambda is_null, cell: is_null & cell.isNotNull(),
    )
    return typed_cols, F.get(
        F.lit(list(SALE_COLUMNS)), F.array_position(cast_failures, True).cast("int") - 1
    )


def rejects(validated_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return the invalid data records with their location, error details and raw text.

    Headers are identified from the raw ``records_df`` to avoid parsing records twice.
    """
    headers_df = records_df.groupBy("file_name").agg(
        *alias_columns(record_no=F.min("record_no"), is_header=F.lit(True))
    )
    # Spark would push an anti join below the filter, and then shuffle the valid records as well.
    return (
        validated_df.filter(F.col("reason").isNotNull())
        .join(headers_df, ["file_name", "record_no"], "left")
        .filter(F.col("is_header").isNull())
        .select("file_name", "record_no", "reason", "column_name", "record_text")
    )


def sum_after_header(value: Column) -> Column:
    """Sum ``value`` over a file's records, excluding the header and treating null as 0."""
    value_or_zero = coalesce_zero(value)
    return F.sum(value_or_zero) - F.min_by(value_or_zero, "record_no")


def count_after_header(condition: Column) -> Column:
    """Count a file's records that meet ``condition``, excluding the header."""
    return sum_after_header(condition.cast("bigint"))


def build_file_report(validated_df: DataFrame) -> DataFrame:
    """Return one row per file with its status (ignored, rejected or loaded) and control totals."""
    totals_df = validated_df.groupBy("file_name").agg(
        *alias_columns(
            data_records=F.count("*") - 1,
            bad=count_after_header(F.isnotnull("reason")),
            revenue=sum_after_header(F.col("sale_total_price")),
        )
    )
    is_loaded = in_sales_file() & (F.col("bad") == 0)
    return totals_df.select(
        "file_name",
        *alias_columns(
            status=F.when(is_loaded, "loaded")
            .when(in_sales_file(), "rejected")
            .otherwise("ignored"),
            data_records=F.col("data_records"),
            bad_records=F.when(in_sales_file(), F.col("bad")),
            rows_loaded=F.when(is_loaded, F.col("data_records")).otherwise(0),
            revenue_loaded=F.when(is_loaded, F.col("revenue")).otherwise(0).cast(MONEY),
        ),
    )


def preview_import(records_df: DataFrame) -> DataFrame:
    """Validate records and run ``build_file_report``. Records in ignored files are counted but not parsed."""
    return build_file_report(
        validate_records(
            records_df.withColumn(
                "record_text", F.when(in_sales_file(), F.col("record_text"))
            )
        )
    )


def extract_headers(records_df: DataFrame, **aggregates: Column) -> DataFrame:
    """Return each file's ``header_no``, ``positions`` (a map of field name to position) and any extra aggregates.

    For duplicate field names, the last occurrence is used.
    """

    def build_position_map(names: Column) -> Column:
        def build_entry(name: Column) -> Column:
            return F.struct(
                name,
                (F.size(names) - F.array_position(F.reverse(names), name)).cast("int"),
            )

        return F.map_from_entries(F.transform(F.array_distinct(names), build_entry))

    names = F.transform(
        csv_text.cells(F.col("header")), lambda name: F.coalesce(name, F.lit(""))
    )
    return (
        records_df.groupBy("file_name")
        .agg(
            *alias_columns(
                header_no=F.min("record_no"),
                header=F.min_by("record_text", "record_no"),
                **aggregates,
            )
        )
        .select(
            "file_name",
            "header_no",
            let(names, build_position_map).alias("positions"),
            *aggregates,
        )
    )


def cell_text_at(position: Column) -> Column:
    """Return the cell at ``position`` as message text: an empty string if empty, null if missing."""
    return F.when(
        position < F.size("cells"), F.coalesce(F.get("cells", position), F.lit(""))
    )


def to_messages(records_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Add a JSON ``payload`` to every non-empty data record, with counts of its numeric and empty fields.

    ``headers_df`` is the output of ``extract_headers``. It should be materialized so that its size is
    known when deciding whether to broadcast it.
    """

    def extract_fields(positions_col: str) -> Column:
        return F.transform_values(
            positions_col, lambda _, position: cell_text_at(position)
        )

    def is_numeric(_name: Column, text: Column) -> Column:
        return text.isNotNull() & text.rlike(csv_text.PLAIN_NUMERAL)

    positions_by_type = {
        "number_positions": F.map_filter(
            "positions", lambda name, _: name.isin(*NUMBER_FIELDS)
        ),
        "text_positions": F.map_filter(
            "positions", lambda name, _: ~name.isin(*NUMBER_FIELDS)
        ),
    }
    data_df = look_up(
        records_df, Lookup(headers_df.withColumns(positions_by_type), ["file_name"])
    ).filter((F.col("record_no") != F.col("header_no")) & (F.col("record_text") != ""))
    non_numeric_values = F.map_filter(
        "numbers", lambda name, text: ~is_numeric(name, text)
    )
    classified_df = with_columns_evaluated_once(
        with_columns_evaluated_once(
            with_parsed_cells(data_df), numbers=extract_fields("number_positions")
        ),
        numerals=F.map_filter("numbers", is_numeric),
        texts=F.map_concat(extract_fields("text_positions"), non_numeric_values),
    )
    return classified_df.withColumns(
        {
            "payload": json_text.build_json_object(F.col("texts"), F.col("numerals")),
            "number_fields": F.size("numerals"),
            "empty_fields": F.size(
                F.filter(F.map_values("texts"), lambda text: text == "")
            ),
        }
    )
