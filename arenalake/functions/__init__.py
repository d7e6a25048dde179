"""Column-level expressions built from Spark's built-in functions."""

from arenalake.functions.columns import (
    NULL_KEY_SENTINEL,
    battle_id,
    map_number,
    map_value,
    parse_battle_time,
    round_half_even_int,
    snapshot_date_of,
    surrogate_key,
    whole_number,
)

__all__ = [
    "NULL_KEY_SENTINEL",
    "battle_id",
    "map_number",
    "map_value",
    "parse_battle_time",
    "round_half_even_int",
    "snapshot_date_of",
    "surrogate_key",
    "whole_number",
]
