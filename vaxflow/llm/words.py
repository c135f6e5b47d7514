"""Word, line and hash rules that the text operators share.

All rules are stated on the UTF-8 bytes of a text. Only the ASCII letters A-Z are
lower-cased, and every byte above 0x7F belongs to a word, so the rules cut the
same words as their regular expressions on code points would.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLANKS = b" \t\n\x0b\x0c\r"

# Letters and digits form words; every other ASCII character separates them.
ALNUM_TABLE = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

_ROLL = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def alnum_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters and digits: ``[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+``."""
    return text.translate(ALNUM_TABLE).split()


def blank_words(text: bytes) -> list[bytes]:
    """Runs between ASCII white space: ``[^\\x20\\x09-\\x0D]+``."""
    return text.split()


def texts_of(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column, NULL as an empty text."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def cut_by_size(batches: Iterator[pa.RecordBatch], size: int = 4 << 20, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Parts of the batches with about ``size`` bytes of text each, or one longer text.

    Words and hashes take many times the room of their text, so a task works on one part at a time.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // size, prepend=-1))
        for start, end in pairwise([*starts.tolist(), len(sizes)]):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash for each run of ``n`` consecutive words; none when there are fewer."""
    if len(hashes) < n:
        return np.empty(0, dtype=np.uint64)
    count = len(hashes) - n + 1
    grams = np.full(count, n, dtype=np.uint64)
    for i in range(n):
        grams = (grams * _ROLL) ^ hashes[i:i + count]
        grams = (grams ^ (grams >> np.uint64(29))) * _MIX
    return grams ^ (grams >> np.uint64(32))


def list_column(values: np.ndarray, lengths: list[int] | np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column whose row ``i`` holds the next ``lengths[i]`` values."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))
