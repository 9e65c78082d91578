"""Count greedy longest-match word pieces in linear time without materializing them (based on Song et al. 2021).

The vocabulary is a trie with one root for word-initial pieces and one for continuation pieces. When no edge matches
the next byte, a failure link gives the number of longest matches in the bytes read so far and the node for the
remaining suffix. Matching never backtracks over the input.
"""

import json
from bisect import bisect_left
from collections.abc import Iterable
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from gristwork.llm.arrays import find_sorted, from_binary, list_sums, to_binary
from gristwork.llm.texts import Texts, is_whitespace, per_text
from gristwork.operators.batches import list_offsets, to_numpy
from gristwork.workspace import spread

# The two trie roots, and the dead state for words that cannot be tokenized with the vocabulary.
_BEGIN, _CONTINUE, _STUCK = 0, 1, -1
_N_ROOTS = 2

# End-of-word sentinel. It matches no edge, so reading it pops all remaining pieces.
_END = 256
_SYMBOLS = 257

# Matching is vectorized while at least this many words are active. The remaining long words use a scalar loop.
_LOCKSTEP_WORDS = 32

_SLICE_BYTES = 2 << 20


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level vocabulary characters to bytes. Printable bytes keep their code point; others start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + rank): byte for rank, byte in enumerate(non_printable)
    }


class PieceCounter:
    """An automaton that counts word pieces, built from UTF-8 ``initial_pieces`` and ``continuation_pieces``.

    An empty piece in ``initial_pieces`` is a standalone word-start marker, followed only by continuation pieces.
    """

    def __init__(
        self, initial_pieces: Iterable[bytes], continuation_pieces: Iterable[bytes]
    ):
        pieces = {bytes([_BEGIN]) + piece for piece in initial_pieces}
        pieces |= {bytes([_CONTINUE]) + piece for piece in continuation_pieces if piece}
        prefixes = {piece[:end] for piece in pieces for end in range(2, len(piece) + 1)}
        # Breadth-first numbering orders nodes like their incoming edges, so an edge's index identifies its target node.
        nodes = [
            bytes([_BEGIN]),
            bytes([_CONTINUE]),
            *sorted(prefixes, key=lambda prefix: (len(prefix), prefix)),
        ]
        node_ids = {prefix: node for node, prefix in enumerate(nodes)}
        links = [_STUCK] * len(nodes)
        pops = [0] * len(nodes)
        for node, prefix in enumerate(nodes):
            if prefix in pieces:
                links[node], pops[node] = _CONTINUE, 1
            elif node >= _N_ROOTS:
                parent = node_ids[prefix[:-1]]
                last_byte = prefix[-1:]
                fallback, n_popped = links[parent], pops[parent]
                while (
                    fallback != _STUCK and nodes[fallback] + last_byte not in node_ids
                ):
                    fallback, n_popped = links[fallback], n_popped + pops[fallback]
                if fallback != _STUCK:
                    links[node], pops[node] = (
                        node_ids[nodes[fallback] + last_byte],
                        n_popped,
                    )
        self._edges = np.array(
            [
                node_ids[prefix[:-1]] * _SYMBOLS + prefix[-1]
                for prefix in nodes[_N_ROOTS:]
            ],
            np.int64,
        )
        self._links = np.array(links, np.int32)
        self._pops = np.array(pops, np.int32)

    @classmethod
    def from_word_pieces(cls, vocabulary: Iterable[str], marker: str = "##") -> Self:
        """Build a counter from a WordPiece vocabulary whose continuation pieces are prefixed with ``marker``."""
        vocabulary = [piece for piece in vocabulary if piece]
        initial = [
            piece.encode() for piece in vocabulary if not piece.startswith(marker)
        ]
        return cls(
            initial,
            [
                piece.removeprefix(marker).encode()
                for piece in vocabulary
                if piece.startswith(marker)
            ],
        )

    @classmethod
    def from_tokenizer_file(cls, path: str) -> Self:
        """Build a counter from a ``tokenizers`` file: WordPiece, or byte-level with space-prefixed initial pieces."""
        model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
        if model["type"] == "WordPiece":
            return cls.from_word_pieces(
                model["vocab"], model["continuing_subword_prefix"]
            )
        alphabet = _byte_alphabet()
        if (
            model.get("end_of_word_suffix")
            or not set("".join(model["vocab"])) <= alphabet.keys()
        ):
            raise ValueError(
                f"{path} marks neither the first nor the later pieces of a word"
            )
        pieces = [bytes(map(alphabet.get, piece)) for piece in model["vocab"]]
        initial = [piece[1:] for piece in pieces if piece[:1] == b" "]
        return cls(initial, [piece for piece in pieces if piece[:1] != b" "])

    def _finish_word(self, state: int, count: int, suffix: bytes) -> int:
        edges, links, pops = map(memoryview, (self._edges, self._links, self._pops))
        for symbol in (*suffix, _END):
            while (state, symbol) != (_CONTINUE, _END):
                edge = state * _SYMBOLS + symbol
                edge_idx = bisect_left(edges, edge)
                if edge_idx < len(edges) and edges[edge_idx] == edge:
                    state = edge_idx + _N_ROOTS
                    break
                state, count = links[state], count + pops[state]
                if state == _STUCK:
                    return 0
        return count

    def word_lengths(self, words: pa.Array) -> np.ndarray:
        """Return the number of pieces in each word, or 0 for words that cannot be tokenized."""
        data, lengths = from_binary(words, np.uint8)
        symbols = np.insert(data.astype(np.int16), np.cumsum(lengths), _END)
        word_idx = np.arange(len(words))
        position = list_offsets(lengths + 1)
        ends = np.cumsum(lengths + 1) - 1
        state, count, result = (np.zeros(len(words), np.int64) for _ in range(3))
        while len(word_idx) >= _LOCKSTEP_WORDS:
            edge_idx, has_edge = find_sorted(
                self._edges, state * _SYMBOLS + symbols[position]
            )
            count += np.where(has_edge, 0, self._pops[state])
            state = np.where(has_edge, edge_idx + _N_ROOTS, self._links[state])
            position += has_edge
            is_complete = (state == _CONTINUE) & (symbols[position] == _END)
            result[word_idx[is_complete]] = count[is_complete]
            active = np.flatnonzero(~is_complete & (state != _STUCK))
            word_idx = word_idx[active]
            position = position[active]
            state = state[active]
            count = count[active]
        for index, start, *progress in zip(
            word_idx.tolist(), position.tolist(), state.tolist(), count.tolist()
        ):
            result[index] = self._finish_word(
                *progress, symbols[start : ends[index]].astype(np.uint8).tobytes()
            )
        return result

    def _count_texts(self, column: pa.Array) -> dict:
        texts = Texts.of(column)
        words = texts.words()
        encoded_words = to_binary(
            texts.data[~is_whitespace(texts.data)], words.length
        ).dictionary_encode()
        piece_counts = self.word_lengths(encoded_words.dictionary)[
            to_numpy(encoded_words.indices)
        ]
        return {
            "n_words": words.per_text,
            "n_tokens": list_sums(np.maximum(piece_counts, 1), words.per_text),
            "n_unknown": list_sums(piece_counts == 0, words.per_text),
        }

    def count(self, text: Column | str) -> Column:
        """Return a struct column with ``n_words``, ``n_tokens`` and ``n_unknown`` for each text.

        Words are delimited by ASCII whitespace and have no length limit. A word that cannot be tokenized counts as one
        unknown token. All counts are zero for null or empty text.
        """
        return per_text(
            text,
            self._count_texts,
            "n_words long, n_tokens long, n_unknown long",
            _SLICE_BYTES,
        )


def count_tokens(docs: DataFrame, counter: PieceCounter) -> DataFrame:
    """Return only ``doc_id`` and the ``PieceCounter.count`` fields for each row, including null and duplicate ids."""
    token_counts = spread(docs.select("doc_id", "text")).select(
        "doc_id", counter.count("text").alias("counts")
    )
    return token_counts.select("doc_id", "counts.*")
