"""Hashed entries in few bytes, on their way between tasks and in memory-mapped tables.

On their way, sorted keys travel as differences, and all columns are compressed.
A stored table keeps four bytes of each key: the bits before them are the same
in a whole shard or number the bucket that the key lies in. An absent key is
taken for a stored one about twice in a billion times, at any size. Values that
many entries share take one byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BUCKET_ENTRIES = 8
_SHARED_VALUES = 255  # the code after the last one means that a value is listed by itself
_PACKED_BITS = 15


def pack(values: np.ndarray, by_byte: bool = True) -> bytes:
    """Compress an array; ``by_byte`` puts first bytes first, which suits small numbers but not repeated hashes."""
    data = np.ascontiguousarray(values)
    if by_byte:
        data = np.ascontiguousarray(data.view(np.uint8).reshape(-1, data.itemsize).T)
    return np.int64(data.nbytes).tobytes() + pa.compress(data.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, kind: type, by_byte: bool = True) -> np.ndarray:
    """The array that :func:`pack` was given."""
    size = int(np.frombuffer(data, np.int64, 1)[0])
    values = np.frombuffer(pa.decompress(memoryview(data)[8:], size, codec="zstd", asbytes=True), np.uint8)
    if by_byte:
        values = np.ascontiguousarray(values.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1)
    return values.view(kind)


def pack_sorted(keys: np.ndarray) -> bytes:
    """Compress sorted keys by their differences."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    """The keys that :func:`pack_sorted` was given."""
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def table(keys: np.ndarray, values: np.ndarray, same_bits: int) -> dict[str, np.ndarray]:
    """Arrays that hold sorted keys, equal in their first ``same_bits`` bits, with a row of whole numbers each."""
    bits = max((len(keys) // _BUCKET_ENTRIES).bit_length(), 1)
    bucket, rest = _split(keys, same_bits, bits)
    small = np.flatnonzero((values < 1 << _PACKED_BITS).all(axis=1))
    packed = np.zeros(len(small), np.int64)
    for column in values[small].T:
        packed = packed << _PACKED_BITS | column
    _, example, kind, times = np.unique(packed, return_index=True, return_inverse=True, return_counts=True)
    frequent = np.argsort(-times, kind="stable")[:_SHARED_VALUES]
    code_of = np.full(len(times), _SHARED_VALUES, np.uint8)
    code_of[frequent] = np.arange(len(frequent))
    codes = np.full(len(keys), _SHARED_VALUES, np.uint8)
    codes[small] = code_of[kind]
    alone = np.flatnonzero(codes == _SHARED_VALUES)
    return {
        "buckets": np.searchsorted(bucket, np.arange((1 << bits) + 1, dtype=np.uint64)).astype(np.uint32),
        "keys": rest,
        "codes": codes,
        "shared": values[small[example[frequent]]].astype(np.int64).ravel(),
        "alone": alone.astype(np.uint32),
        "alone_values": values[alone].astype(np.int64).ravel(),
    }


def _split(keys: np.ndarray, same_bits: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    keys = keys << np.uint64(same_bits)
    return keys >> np.uint64(64 - bits), (keys << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)


def find(stored: dict[str, np.ndarray], keys: np.ndarray, same_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Which keys a table holds, and where."""
    buckets, rest = stored["buckets"], stored["keys"]
    if not len(rest):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    bucket, wanted = _split(keys, same_bits, (len(buckets) - 1).bit_length() - 1)
    at, last = buckets[bucket].astype(np.int64), buckets[bucket + np.uint64(1)].astype(np.int64)
    for power in reversed(range(int((last - at).max(initial=0)).bit_length())):
        ahead = at + (1 << power)
        at = np.where((rest.take(ahead - 1, mode="clip") < wanted) & (ahead <= last), ahead, at)
    return (rest.take(at, mode="clip") == wanted) & (at < last), at


def values_at(stored: dict[str, np.ndarray], at: np.ndarray | slice, width: int) -> np.ndarray:
    """The rows of ``width`` numbers at these places of a table."""
    codes = stored["codes"][at]
    shared = np.vstack((stored["shared"].reshape(-1, width), np.zeros((1, width), np.int64)))
    values = shared[np.minimum(codes, len(shared) - 1)]
    alone = np.flatnonzero(codes == _SHARED_VALUES)
    if len(alone):
        places = np.arange(len(stored["codes"]))[at][alone] if isinstance(at, slice) else at[alone]
        values[alone] = stored["alone_values"].reshape(-1, width)[np.searchsorted(stored["alone"], places)]
    return values
