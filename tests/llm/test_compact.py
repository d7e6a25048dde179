"""Packed arrays come back as they were, and compact tables give each key its values."""

from __future__ import annotations

import numpy as np
import pytest

from arenalake.llm import compact


@pytest.mark.parametrize("size", [0, 1, 1000])
def test_packing_is_undone(size):
    rng = np.random.default_rng(size)
    keys = np.sort(rng.integers(0, 1 << 64, size, np.uint64))
    assert (compact.unpack_sorted(compact.pack_sorted(keys)) == keys).all()
    for by_byte in (True, False):
        assert (compact.unpack(compact.pack(keys, by_byte), np.uint64, by_byte) == keys).all()


@pytest.mark.parametrize("size", [0, 1, 7, 50_000])
@pytest.mark.parametrize("same_bits", [0, 5])
def test_tables_hold_small_large_and_many_different_values(size, same_bits):
    rng = np.random.default_rng(size)
    every = np.unique(rng.integers(0, 1 << (64 - same_bits), 2 * size, np.uint64))
    keys, others = every[::2], every[1::2]
    values = rng.zipf(1.3, (len(keys), 3)).clip(0, 1 << 40)
    stored = compact.table(keys, values, same_bits)
    hit, at = compact.find(stored, keys, same_bits)
    assert hit.all()
    assert (compact.values_at(stored, at, 3) == values).all()
    assert (compact.values_at(stored, slice(None), 3) == values).all()
    assert not compact.find(stored, others, same_bits)[0].any()
