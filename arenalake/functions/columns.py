"""Column expressions shared by the flattening, staging and mart jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text a surrogate key writes for a null part, so keys stay compatible with
# keys made by the warehouse macro the marts were first modelled on.
NULL_KEY_SENTINEL = "_dbt_utils_surrogate_key_null_"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: Column | str, type_name: str = "int") -> Column:
    """Text to a whole number; anything that is not one (empty text, '1.5', 'abc', overflow) is null."""
    return _try_cast(col_of(c), type_name)


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)


def map_value(map_col: Column | str, key: str) -> Column:
    """Value under ``key`` in a string map; null when the map or the key is missing."""
    return F.try_element_at(col_of(map_col), F.lit(key))


def map_number(map_col: Column | str, key: str, type_name: str = "int") -> Column:
    return _try_cast(map_value(map_col, key), type_name)


def snapshot_date_of(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """The landing day formed by the partition columns of a raw document."""
    return F.make_date(F.col(year), F.col(month), F.col(day))


def surrogate_key(*cols: Column | str) -> Column:
    """MD5 of the parts as text joined by '-', nulls written as a fixed sentinel."""
    parts = [F.coalesce(col_of(c).cast("string"), F.lit(NULL_KEY_SENTINEL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def battle_id(battle_time: Column | str, tag_a: Column | str, tag_b: Column | str) -> Column:
    """SHA-256 of time, lesser tag and greater tag joined by '_'; the same from either side's log.

    ``least`` and ``greatest`` skip nulls and ``concat_ws`` leaves null parts out.
    """
    a, b = col_of(tag_a), col_of(tag_b)
    return F.sha2(F.concat_ws("_", col_of(battle_time), F.least(a, b), F.greatest(a, b)), 256)


_COMPACT_TIME = r"^[0-9]{8}T[0-9]{6}(\.[0-9]{1,6})?Z$"
_EXTENDED_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z$"
# 1-based start of year, month, day, hour, minute, second in each accepted form.
_COMPACT_AT = (1, 5, 7, 10, 12, 14)
_EXTENDED_AT = (1, 6, 9, 12, 15, 18)


def _parse_at(text: Column, positions: tuple[int, ...]) -> Column:
    y, mo, d, h, mi, s = positions
    seconds = F.concat(
        F.substring(text, s, 2),
        F.regexp_replace(F.substring(text, s + 2, 8), "Z$", ""),
    )
    return F.try_make_timestamp_ntz(
        F.substring(text, y, 4).cast("int"),
        F.substring(text, mo, 2).cast("int"),
        F.substring(text, d, 2).cast("int"),
        F.substring(text, h, 2).cast("int"),
        F.substring(text, mi, 2).cast("int"),
        seconds.cast("decimal(16,6)"),
    )


def parse_battle_time(c: Column | str) -> Column:
    """UTC wall time of a battle as ``timestamp_ntz``.

    Accepts the compact form ``yyyyMMdd'T'HHmmss.SSS'Z'`` and extended ISO 8601
    (``yyyy-MM-dd'T'HH:mm:ss.SSS'Z'``); anything else, or an impossible date, is
    null. The shape is checked once with a pattern and the fields are cut by
    position, so the session time zone never enters.
    """
    text = col_of(c)
    return (
        F.when(text.rlike(_COMPACT_TIME), _parse_at(text, _COMPACT_AT))
        .when(text.rlike(_EXTENDED_TIME), _parse_at(text, _EXTENDED_AT))
    )


def round_half_even_int(c: Column | str) -> Column:
    """Round to the nearest whole number, ties to even (2.5 -> 2, 3.5 -> 4), as int."""
    return F.bround(col_of(c).cast("double"), 0).try_cast("int")
