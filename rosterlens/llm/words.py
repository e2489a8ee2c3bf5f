"""Vectorized word splitting, hashing and cached lookup for batches of text."""

import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from rosterlens.llm.batches import from_buffers

WHITE_SPACE = " \t\n\v\f\r"
MAX_CACHE_ENTRIES = 400_000
MAX_CACHED_WORD_BYTES = 48

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def classify_bytes(
    data: np.ndarray, classes: dict[str, int], non_ascii: int = 0
) -> np.ndarray:
    """Map each byte to its class id in ``classes``, whose keys are strings of ASCII characters.

    Unlisted ASCII bytes map to zero, and non-ASCII bytes map to ``non_ascii``.
    """
    table = bytearray(128) + bytes([non_ascii]) * 128
    for characters, class_id in classes.items():
        for character in characters:
            table[ord(character)] = class_id
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def character_mask(
    data: np.ndarray, characters: str, non_ascii: bool = False
) -> np.ndarray:
    """Return a mask of the bytes that match any of the ASCII ``characters``."""
    return classify_bytes(data, {characters: 1}, non_ascii).view(bool)


def alphanumeric_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 word bytes, excluding non-word ASCII and symbol and emoji blocks."""
    mask = character_mask(
        data, string.ascii_letters + string.digits + "_", non_ascii=True
    )
    for lead_byte, length in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):
        mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    return mask


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return np.frombuffer(data.tobytes().lower(), np.uint8)


def find_words(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of true values, split at ``boundaries``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    """Extract the bytes of each span. Spans must be sorted and non-overlapping."""
    with_gaps = from_buffers(
        data, np.append(np.column_stack([starts, ends]), len(data))
    )
    return with_gaps.take(np.arange(0, 2 * len(starts), 2))


def leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack up to eight bytes from each start offset into a little-endian uint64."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    return uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]


def hash_integers(*parts: np.ndarray | int) -> np.ndarray:
    """Compute a platform-independent 64-bit hash of integers. The high bits are the best mixed."""
    hashes = np.zeros(1, np.uint64)
    for part in parts:
        hashes = (
            hashes ^ np.asarray(part).astype(np.uint64, copy=False)
        ) * _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a feature hash for each word from its length and its first and last eight bytes."""
    lengths = ends - starts
    suffixes = leading_bytes(data, np.maximum(starts, ends - 8), lengths)
    return hash_integers(leading_bytes(data, starts, lengths), lengths, suffixes)


def map_words_cached(
    words: pa.BinaryArray,
    compute: Callable[[list[str]], Iterable],
    cache: dict[bytes, object],
    result_type: pa.DataType,
) -> pa.Array:
    """Map each word to a value, computing only distinct words missing from the bounded cache."""
    encoded = words.dictionary_encode()
    unique_words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    values = list(map(cache.get, unique_words))
    cache_misses = [idx for idx, value in enumerate(values) if value is None]
    has_capacity = len(cache) < MAX_CACHE_ENTRIES
    for idx, value in zip(
        cache_misses, compute([unique_words[idx].decode() for idx in cache_misses])
    ):
        values[idx] = value
        if has_capacity and len(unique_words[idx]) <= MAX_CACHED_WORD_BYTES:
            cache[unique_words[idx]] = value
    return pa.array(values, result_type).take(encoded.indices)
