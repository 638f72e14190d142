"""Vectorized 64-bit XXH3 string hashing that matches the ``xxhash`` package.

That package's per-call overhead far exceeds the cost of hashing a word. For strings of up to 16
bytes, XXH3 is a few integer operations on the leading and trailing bytes, which NumPy vectorizes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from jobtally.llm.batches import values_of

# Prefix of the default secret from the XXH3 specification.
_XXH3_SECRET = np.frombuffer(
    bytes.fromhex(
        "b8fe6c3923a44bbe 7c01812cf721ad1c ded46de9839097db 7240a4a4b7b3671f"
        "cb79e64eccc0e578 825ad07dccff7221 b8084674f743248e"
    ),
    "<u8",
)
_LOW_32_MASK = 0xFFFFFFFF
_STRINGS_PER_CHUNK = 1 << 15


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash the UTF-8 bytes of each string. ``strings`` must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    hashes = np.empty(len(strings), np.uint64)
    for offset in range(0, len(strings), _STRINGS_PER_CHUNK):
        chunk = slice(offset, offset + _STRINGS_PER_CHUNK)
        _hash_into(hashes[chunk], strings[chunk])
    return hashes


def _hash_into(hashes: np.ndarray, strings: pa.LargeBinaryArray) -> None:
    _, offsets, data = strings.buffers()
    starts = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    sizes = np.diff(starts)
    for min_size, max_size, hash_func in [
        (1, 3, _hash_1_to_3_bytes),
        (4, 8, _hash_4_to_8_bytes),
        (9, 16, _hash_9_to_16_bytes),
    ]:
        if len(indices := np.flatnonzero((sizes >= min_size) & (sizes <= max_size))):
            hashes[indices] = hash_func(data, starts[indices], sizes[indices])
    fallback_indices = np.flatnonzero((sizes == 0) | (sizes > 16))
    fallback_hashes = map(
        xxhash.xxh3_64_intdigest, values_of(strings.take(fallback_indices))
    )
    hashes[fallback_indices] = np.fromiter(
        fallback_hashes, np.uint64, len(fallback_indices)
    )


def _read_little_endian(data: pa.Buffer, starts: np.ndarray, size: int) -> np.ndarray:
    """Read a little-endian integer of ``size`` bytes at each offset in ``starts``."""
    strided_view = np.ndarray(len(data) - size + 1, f"<u{size}", data, strides=1)
    return strided_view[starts].astype(np.uint64, copy=False)


def _hash_1_to_3_bytes(
    data: pa.Buffer, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    first, middle, last = (
        _read_little_endian(data, starts + pos, 1) for pos in (0, sizes >> 1, sizes - 1)
    )
    bits = first << 16 | middle << 24 | last | sizes.view(np.uint64) << 8
    bits ^= (_XXH3_SECRET[0] ^ _XXH3_SECRET[0] >> 32) & _LOW_32_MASK
    bits *= 0xC2B2AE3D27D4EB4F
    bits = (bits ^ bits >> 29) * 0x165667B19E3779F9
    return bits ^ bits >> 32


def _hash_4_to_8_bytes(
    data: pa.Buffer, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    bits = (
        _read_little_endian(data, starts, 4) << 32
        | _read_little_endian(data, starts + sizes - 4, 4)
    ) ^ (_XXH3_SECRET[1] ^ _XXH3_SECRET[2])
    bits = (
        bits ^ (bits << 49 | bits >> 15) ^ (bits << 24 | bits >> 40)
    ) * 0x9FB21C651E98DF25
    bits = (bits ^ ((bits >> 35) + sizes.view(np.uint64))) * 0x9FB21C651E98DF25
    return bits ^ bits >> 28


def _hash_9_to_16_bytes(
    data: pa.Buffer, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    first = _read_little_endian(data, starts, 8) ^ (_XXH3_SECRET[3] ^ _XXH3_SECRET[4])
    last = _read_little_endian(data, starts + sizes - 8, 8) ^ (
        _XXH3_SECRET[5] ^ _XXH3_SECRET[6]
    )
    bits = (
        sizes.view(np.uint64)
        + first.byteswap()
        + last
        + (first * last ^ _multiply_high_64(first, last))
    )
    bits = (bits ^ bits >> 37) * 0x165667919E3779F9
    return bits ^ bits >> 32


def _multiply_high_64(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the upper 64 bits of each 128-bit product."""
    a_high = a >> 32
    a_low = a & _LOW_32_MASK
    b_high = b >> 32
    b_low = b & _LOW_32_MASK
    middle = a_high * b_low + (a_low * b_low >> 32)
    return (
        a_high * b_high
        + (middle >> 32)
        + ((a_low * b_high + (middle & _LOW_32_MASK)) >> 32)
    )
