"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import json
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gristwork.llm.arrays import from_binary, list_sums, concat_ranges, to_binary
from gristwork.llm.frames import deduplicate_by_id
from gristwork.llm.texts import Texts, text_slices
from gristwork.operators.batches import list_parent_indices, list_offsets, to_numpy
from gristwork.workspace import spread

ID_TYPE = "<u4"

_SLICE_BYTES = 2 << 20
_WORDS_PER_CALL = 256

# The per-task cache of words and their token ids is cleared when it reaches this size.
_CACHE_BYTES = 20 << 20

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


class TextEncoder:
    """Encodes text as token ids using a ``tokenizers`` JSON definition, without adding special tokens.

    A plain byte-level tokenizer never merges across a space that precedes a visible character, so its output is
    cached per word and only cache misses are encoded. Other tokenizers encode each text in full.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.record_batch(
            dict.fromkeys(["word", "ids"], pa.array([], pa.binary()))
        )
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added = config["added_tokens"]
        self._is_wordwise = (
            config["normalizer"] is None
            and {
                "type": "ByteLevel",
                "use_regex": True,
                "add_prefix_space": False,
            }.items()
            <= pre_tokenizer.items()
            and not any(
                config["model"].get(key)
                for key in ("continuing_subword_prefix", "end_of_word_suffix")
            )
            and not any(
                token["lstrip"] or token["rstrip"] or " " in token["content"]
                for token in added
            )
        )
        if self._is_wordwise:
            self._opens_word = np.arange(256) > 0x20
            self._opens_word[
                _UNICODE_SPACE_LEAD_BYTES
                + [token["content"].encode()[0] for token in added]
            ] = False
            byte_lengths = {
                token_id: len(piece)
                for piece, token_id in config["model"]["vocab"].items()
            }
            byte_lengths |= {
                token["id"]: len(token["content"].encode()) for token in added
            }
            self._token_bytes = np.bincount(
                list(byte_lengths), list(byte_lengths.values())
            ).astype(np.int64)

    def _encode_each(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        id_arrays = [
            np.array(encode([text], add_special_tokens=False)[0].ids, ID_TYPE)
            for text in texts
        ]
        return np.concatenate([np.empty(0, ID_TYPE), *id_arrays]), np.array(
            [len(ids) for ids in id_arrays], np.int64
        )

    def _encode_words(self, words: pa.Array, is_space_prefixed: np.ndarray) -> pa.Array:
        """Return each word's packed ids. Space-prefixed words are encoded in batches, then split by byte length."""
        order = np.argsort(is_space_prefixed, kind="stable")
        words, n_bare = words.take(order), len(words) - int(is_space_prefixed.sum())
        strings = words.cast(pa.string()).to_pylist()
        ids, _ = self._encode_each(
            chain(
                strings[:n_bare],
                map("".join, batched(strings[n_bare:], _WORDS_PER_CALL)),
            )
        )
        ends = np.cumsum(self._token_bytes[ids]).searchsorted(
            np.cumsum(Texts.of(words).lengths), "right"
        )
        return to_binary(ids, np.diff(ends, prepend=0)).take(np.argsort(order))

    def _recall_or_encode(
        self, words: pa.Array, is_space_prefixed: np.ndarray
    ) -> pa.Array:
        """Return the packed token ids for distinct ``words``, encoding and caching any cache misses."""
        cache = self._known if self._known.nbytes < _CACHE_BYTES else self._known[:0]
        word_idx = to_numpy(pc.index_in(cache["word"], words).fill_null(-1))
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(cache) + np.arange(len(misses))
        entries = {
            "word": words.take(misses),
            "ids": self._encode_words(words.take(misses), is_space_prefixed[misses]),
        }
        self._known = pa.concat_batches([cache, pa.record_batch(entries)])
        return self._known["ids"].take(cache_idx)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._is_wordwise:
            return self._encode_each(column.fill_null("").to_pylist())
        texts = Texts.of(column)
        is_boundary = np.roll(
            texts.after(texts.data == 0x20)
            & texts.translate(self._opens_word).data.view(bool),
            -1,
        )
        is_word_start = is_boundary.copy()
        is_word_start[list_offsets(texts.lengths)[texts.lengths > 0]] = True
        starts = np.flatnonzero(is_word_start)
        words = to_binary(
            texts.data, np.diff(starts, append=len(texts.data))
        ).dictionary_encode()
        is_space_prefixed = np.ones(len(words.dictionary), bool)
        is_space_prefixed[to_numpy(words.indices)[~is_boundary[starts]]] = False
        ids, counts = from_binary(
            self._recall_or_encode(words.dictionary, is_space_prefixed).take(
                words.indices
            ),
            ID_TYPE,
        )
        return ids, list_sums(
            counts, np.diff(starts.searchsorted(np.cumsum(texts.lengths)), prepend=0)
        )


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-lengths // capacity)
    doc_idx = list_parent_indices(n_pieces)
    piece = concat_ranges(0, n_pieces)
    end = lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece) * capacity
    start = np.maximum(end - capacity, 0)
    metadata = {
        "doc_id": doc_ids.take(doc_idx),
        "piece": piece.astype(np.int32),
        "start": start,
        "length": end - start,
    }
    return pa.record_batch({**metadata, "ids": to_binary(ids, end - start)})


def cut_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``. Only documents exceeding ``capacity`` are split, and only the first
    piece may be short, so the end of the document keeps a full context. ``start`` is the piece's token offset in the
    document, and ``ids`` holds token ids packed as little-endian uint32.

    Null text is treated as empty and yields one piece containing only ``eos_id``. Texts are never truncated. Rows with
    a null id are dropped, rows are deduplicated by id, and other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in (
            chunk for batch in batches for chunk in text_slices(batch, _SLICE_BYTES)
        ):
            encoder = encoder or TextEncoder(tokenizer_json)
            ids, lengths = encoder.encode(chunk["text"])
            yield _build_piece_batch(
                chunk["doc_id"],
                np.insert(ids, np.cumsum(lengths), eos_id),
                lengths + 1,
                capacity,
            )

    docs = deduplicate_by_id(
        docs.select(
            F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
        )
    )
    return spread(docs).mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )
