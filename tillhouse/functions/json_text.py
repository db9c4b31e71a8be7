"""Parse sale fields from JSON payloads and serialize CSV cells as JSON.

Each payload is parsed once into strings. This loses the original JSON types and any decimal digits beyond
double precision. A payload is parsed a second time only if that could affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.binding import let
from tillhouse.functions.csv_text import PLAIN_NUMERAL
from tillhouse.functions.dates import parse_message_date
from tillhouse.model import SALE_COLUMNS, Field

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_NON_INTEGER_CHAR = r"[^\d+-]"
_NUMERAL_WITH_INTEGER_PART = r"\A[+-]?\d++(?:\.\d++)?\z"
_SCIENTIFIC_NUMERAL = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)[eE][+-]?\d++ *+\z"
_JSON_NUMERAL = r"\A-?(?:0|[1-9]\d*+)(?:\.\d++)?\z"

# Matches the start of an array, object or double that the parser has re-serialized.
_RESERIALIZED_PREFIX = r'(?:[\[{]|-?\d++\.|"?-?Infinity)'

# In valid JSON a quote after a word character always closes a string, so this matches only the ends of keys.
_KEY_END_AND_TOKEN = r'"(?<=\w")\s*+:\s*+(-?\d[\d.eE+-]*+|[\[{]|)'


def parse_json_object(payload: Column, fields: Sequence[Field]) -> Column:
    """Parse a JSON payload into a struct of ``fault`` and ``texts``.

    ``fault`` is the error reason, or null if the payload is exactly one JSON object with no duplicate keys.
    ``texts`` holds the string values of ``fields`` in order, with null for missing fields and JSON nulls.
    """
    # The parser ignores anything after the first value. To detect trailing content, wrap the payload in an array
    # with its hash as a sentinel second element: trailing content either breaks the array or displaces the hash.
    sentinel = F.xxhash64(payload).cast("string")
    wrapped_payload = F.concat(
        F.lit("["), payload, F.lit(',{"seal":"'), sentinel, F.lit('"}]')
    )
    names = F.lit([field.name for field in fields]).cast("array<string>")
    positions = F.lit([SALE_COLUMNS.index(field.name) for field in fields]).cast(
        "array<int>"
    )

    def reparse(texts: Column) -> Column:
        return F.when(
            _needs_raw_tokens(texts, fields),
            _restore_raw_tokens(payload, names, texts, fields),
        ).otherwise(texts)

    def validate_and_extract(parsed: Column) -> Column:
        values = F.get(parsed, 0)
        is_object = values.isNotNull() & F.get(parsed, 1)["seal"].eqNullSafe(sentinel)
        # Fast path: most messages contain exactly the sale fields in schema order, so no key lookups are needed.
        in_order = F.map_keys(values) == F.lit(list(SALE_COLUMNS))
        has_duplicate_key = ~in_order & (
            F.size(F.array_distinct(F.map_keys(values))) < F.size(values)
        )
        error = F.when(~is_object, _invalid_object_reason(payload)).when(
            has_duplicate_key, "repeated key"
        )
        by_position = F.transform(
            positions, lambda position: F.map_values(values)[position]
        )
        texts = let(
            F.when(in_order, by_position).otherwise(
                F.transform(names, lambda name: values[name])
            ),
            reparse,
        )
        return F.struct(error.alias("fault"), texts.alias("texts"))

    return let(
        F.from_json(
            wrapped_payload, "array<map<string, string>>", _STRICT_JSON_OPTIONS
        ),
        validate_and_extract,
    )


def _invalid_object_reason(payload: Column) -> Column:
    return (
        F.when(payload.isNull(), "no payload")
        .when(F.trim(payload) == "", "empty payload")
        .when(
            ~payload.rlike(r"\A\s*+\{") & F.try_parse_json(payload).isNotNull(),
            "not a JSON object",
        )
        .otherwise("not valid JSON")
    )


def _needs_raw_tokens(texts: Column, fields: Sequence[Field]) -> Column:
    """Return whether any field's parsed string is ambiguous without its raw JSON token."""
    positions_by_pattern: dict[str, list[int]] = {}
    for position, field in enumerate(fields):
        if not field.is_date:
            positions_by_pattern.setdefault(_ambiguous_text_pattern(field), []).append(
                position
            )
    is_ambiguous = F.lit(False)
    for pattern, positions in positions_by_pattern.items():
        is_ambiguous |= F.exists(
            F.lit(positions), lambda position: texts[position].rlike(pattern)
        )
    return is_ambiguous


def _ambiguous_text_pattern(field: Field) -> str:
    if field.is_integer:
        return _NON_INTEGER_CHAR
    if field.is_text:
        # The parser normalizes -0 to 0.
        return rf"\A(?:{_RESERIALIZED_PREFIX}|0\z)"
    needs_no_rounding = rf"-?\d++\.\d{{1,{field.dtype.scale}}}\z"
    return rf"\A(?!{needs_no_rounding}){_RESERIALIZED_PREFIX}"


def _restore_raw_tokens(
    payload: Column, names: Column, texts: Column, fields: Sequence[Field]
) -> Column:
    """Restore the payload's original numeric literals and invalidate values of the wrong JSON type.

    Integer fields accept the number 12.7 but not the string "12.7", so the string is re-quoted. Text
    fields accept the string "[1]" but not the array [1], so the array becomes null.
    """
    # Turns {"a": 1.50, "b": "x"} into {"a": "1.50", "": 1.50, "b": "", "": "x"}.
    tokens = F.from_json(
        F.regexp_replace(payload, _KEY_END_AND_TOKEN, '":"$1","":$1'),
        "map<string, string>",
    )

    def restore_token(name: Column, text: Column, token: Column) -> Column:
        is_text_field = name.isin([field.name for field in fields if field.is_text])
        is_integer_field = name.isin(
            [field.name for field in fields if field.is_integer]
        )
        return (
            F.when(token.isin("[", "{"), F.when(~is_text_field, text))
            .when(token != "", token)
            .when(
                is_integer_field & text.rlike(_NON_INTEGER_CHAR),
                F.concat(F.lit('"'), text, F.lit('"')),
            )
            .otherwise(text)
        )

    return let(
        tokens,
        lambda raw: F.zip_with(
            names, texts, lambda name, text: restore_token(name, text, raw[name])
        ),
    )


def cast_json_value(text: Column, field: Field) -> Column:
    """Cast a string from ``parse_json_object`` to its field's type, returning null if it is invalid.

    Decimals are rounded half up and integers are truncated toward zero.
    """
    if field.is_text:
        return text
    if field.is_date:
        return parse_message_date(text)
    if field.is_integer:
        value = F.when(
            text.rlike(_NUMERAL_WITH_INTEGER_PART),
            F.substring_index(text, ".", 1).try_cast(field.dtype),
        )
    else:
        value = F.when(text.rlike(PLAIN_NUMERAL), text.try_cast(field.dtype))
    return value.when(
        text.rlike(_SCIENTIFIC_NUMERAL), text.try_cast("double").try_cast(field.dtype)
    )


def _to_json_number(text: Column) -> Column:
    """Format a numeric string for JSON: no spaces, plus sign or leading zeros, and digits around any decimal point."""
    stripped = F.regexp_replace(F.trim(text), r"\A\+?(-?)0*+", "$1")
    with_integer_part = F.regexp_replace(stripped, r"\A(-?+)(?!\d)", r"$1\0")
    return F.when(text.rlike(_JSON_NUMERAL), text).otherwise(
        F.regexp_replace(with_integer_part, r"\.\z", ".0")
    )


def build_json_object(string_map: Column, numeric_map: Column) -> Column:
    """Build a JSON object from a map of strings and a map of plain numeric strings whose keys need no escaping."""
    numeric_entries = F.transform_values(
        numeric_map,
        lambda name, value: F.concat(
            F.lit('"'), name, F.lit('":'), _to_json_number(value)
        ),
    )
    string_entries = F.when(
        F.size(string_map) > 0, F.btrim(F.to_json(string_map), F.lit("{}"))
    )
    return F.concat(
        F.lit("{"),
        F.concat_ws(",", F.map_values(numeric_entries), string_entries),
        F.lit("}"),
    )
