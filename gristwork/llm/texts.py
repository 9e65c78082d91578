"""Text batches stored as flat byte arrays for vectorized word splitting and hashing."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from gristwork.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    list_sums,
    concat_ranges,
    mix64,
)
from gristwork.operators.batches import ArrowColumn, split_batch, list_offsets, to_numpy

# Bytes of text processed at a time. Intermediate arrays use roughly a dozen times as much memory.
SLICE_BYTES = 1 << 20

ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class WordSpans:
    """Byte offsets and lengths of the words in a ``Texts`` batch, and the word count of each text."""

    first: np.ndarray
    length: np.ndarray
    per_text: np.ndarray


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts and their byte lengths."""

    data: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, column: ArrowColumn) -> Self:
        return cls(*from_binary(column, np.uint8))

    def translate(self, table: np.ndarray) -> Self:
        return type(self)(
            np.frombuffer(self.data.tobytes().translate(table.tobytes()), np.uint8),
            self.lengths,
        )

    def after(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each byte directly follows a byte selected by ``mask`` within the same text."""
        shifted_mask = np.roll(mask, 1)
        shifted_mask[list_offsets(self.lengths)[self.lengths > 0]] = False
        return shifted_mask

    def words(self) -> WordSpans:
        """Return the spans of the whitespace-delimited words."""
        in_word = ~is_whitespace(self.data)
        is_continuation = in_word & self.after(in_word)
        starts = np.flatnonzero(in_word & ~is_continuation)
        ends = np.flatnonzero(in_word & ~np.roll(is_continuation, -1))
        return WordSpans(
            starts,
            ends - starts + 1,
            np.diff(starts.searchsorted(np.cumsum(self.lengths)), prepend=0),
        )

    def windows(self) -> np.ndarray:
        """Return the 8-byte sliding window at each offset as a little-endian uint64."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def hashes(self, words: WordSpans) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        windows = self.windows()
        hashes = mix64(
            windows[words.first] & _LOW_BYTE_MASKS[np.minimum(words.length, 8)]
        )
        long_words = np.flatnonzero(words.length > 8)
        n_tail_windows = (words.length[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_windows)
        offset = 8 * concat_ranges(1, n_tail_windows)
        tail = (
            windows[words.first[word_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(words.length[word_idx] - offset, 8)]
        )
        hashes[long_words] += list_sums(
            mix64(mix64(tail) + offset.astype(np.uint64) * GOLDEN_GAMMA), n_tail_windows
        )
        return mix64(hashes + words.length.astype(np.uint64) * GOLDEN_GAMMA)


def text_slices(
    batch: pa.RecordBatch | pa.Table, n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch | pa.Table]:
    """Yield slices of the batch with about ``n_bytes`` in the ``text`` column. Individual texts are never split."""
    for chunk in split_batch(
        batch, to_numpy(pc.binary_length(batch["text"]).fill_null(0)) + 16, n_bytes
    ):
        yield chunk
        # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def per_text(
    text: Column | str,
    compute_fields: Callable[[pa.Array], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Return a struct column with the given ``schema`` by applying ``compute_fields`` to each slice of texts."""

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = text_slices(pa.record_batch({"text": texts}), slice_bytes)
        return pa.concat_arrays(
            [
                pa.record_batch(compute_fields(chunk["text"])).to_struct_array()
                for chunk in chunks
            ]
        )

    return F.arrow_udf(process_batch, schema)(
        F.coalesce(F.make_valid_utf8(text), F.lit(""))
    )
