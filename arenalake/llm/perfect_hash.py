"""A minimal perfect hash: maps n distinct 64-bit keys to 0..n-1 in about three bits a key.

Keys go through levels of bit arrays. A key whose slot in a level is wanted by
no other key takes it; the others try again, with another hash, in the next
and smaller level. A key's number is the count of taken slots before its own.
"""

from __future__ import annotations

import numpy as np

from arenalake.llm.textbytes import mix

# Slots per key that is left at each level.
ROOM = 2


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64))) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> dict[str, np.ndarray]:
    """The hash of distinct keys as arrays: level sizes, taken slots as bits, and slots taken before each word."""
    sizes, taken = [], []
    while len(keys):
        size = 64 * -(-ROOM * len(keys) // 64)
        slots = _slots(keys, len(sizes), size)
        alone = np.bincount(slots, minlength=size) == 1
        sizes.append(size)
        taken.append(alone)
        keys = keys[~alone[slots]]
    bits = np.packbits(np.concatenate(taken) if taken else np.zeros(0, bool), bitorder="little").view(np.uint64)
    before = np.concatenate(([0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)))
    return {"sizes": np.array(sizes, np.int64), "bits": bits, "before": before}


def number(table: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Each key's number. A key the table was not built from gets any number, or -1."""
    numbers = np.full(len(keys), -1, np.int64)
    left = np.arange(len(keys))
    start = 0
    for level, size in enumerate(table["sizes"]):
        if not len(left):
            break
        slots = _slots(keys[left], level, int(size)) + start
        words = table["bits"][slots >> 6]
        shift = (slots & 63).astype(np.uint64)
        taken = (words >> shift) & np.uint64(1) == 1
        below = words & ((np.uint64(1) << shift) - np.uint64(1))
        numbers[left[taken]] = (table["before"][slots >> 6] + np.bitwise_count(below))[taken]
        left = left[~taken]
        start += int(size)
    return numbers
