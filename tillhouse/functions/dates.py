"""Date parsing and calendar attributes, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.binding import let

# The accepted date formats: M/d/yyyy and yyyy-MM-dd, from year 1 on.
_SLASH_DATE = r"\A\d{1,2}/\d{1,2}/(?!0000)\d{4}\z"
_ISO_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"

_SECONDS_PER_DAY = 86_400


def _parse_slash_date(
    text: Column, build: Callable[[Column, Column, Column], Column]
) -> Column:
    """Return ``build(year, month, day)`` for strings in M/d/yyyy format."""
    return F.when(
        text.rlike(_SLASH_DATE),
        let(F.split(text, "/"), lambda parts: build(parts[2], parts[0], parts[1])),
    )


def parse_file_date(text: Column) -> Column:
    """Parse an M/d/yyyy or yyyy-MM-dd date, returning null for invalid dates and other formats."""
    return (
        _parse_slash_date(text, partial(F.concat_ws, "-"))
        .when(text.rlike(_ISO_DATE), text)
        .try_cast("date")
    )


def parse_message_date(text: Column) -> Column:
    """Parse an M/d/yyyy date, clamping days 29 to 31 to the end of shorter months."""

    def clamp_to_month_end(year: Column, month: Column, day_text: Column) -> Column:
        month_start = F.concat_ws("-", year, month).try_cast("date")
        day = day_text.cast("int")
        return F.when(
            day.between(1, 31),
            F.least(F.date_add(month_start, day - 1), F.last_day(month_start)),
        )

    return _parse_slash_date(text, clamp_to_month_end)


def month_number(date: Column | str) -> Column:
    """Return a month index that is consecutive across years."""
    return F.year(date) * 12 + F.month(date) - 1


def month_columns(month_index: Column) -> dict[str, Column]:
    """Derive ``year``, ``month`` and ``year_month`` (e.g. 2023-04) from a month index."""
    year = F.floor(month_index / 12).cast("int")
    month = F.pmod(month_index, F.lit(12)) + 1
    label = F.when(month_index.isNotNull(), F.format_string("%04d-%02d", year, month))
    return {"year": year, "month": month, "year_month": label}


def year_month(month_index: Column) -> Column:
    return month_columns(month_index)["year_month"]


def calendar_columns(date_col: str) -> dict[str, Column]:
    """Derive the calendar dimension attributes from a sale date."""
    return {
        "sale_year": F.year(date_col),
        "sale_month": F.month(date_col),
        "sale_day": F.dayofmonth(date_col),
        "sale_quarter": F.quarter(date_col),
        "sale_day_of_week": F.upper(F.date_format(date_col, "EEEE")),
    }


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
