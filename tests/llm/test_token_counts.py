import base64
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from gristwork.llm.queries import default_tokenizer_file
from gristwork.llm.token_counts import PieceCounter, count_tokens
from tests.helpers import rows
from tests.llm.brute_force import count_word_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    create_texts_df,
    with_edge_case_rows,
)

PIECES = st.sets(st.text("abc", max_size=5).map(str.encode), max_size=20)


@given(
    PIECES,
    PIECES,
    st.lists(st.text("abc", min_size=1, max_size=14).map(str.encode), max_size=10),
)
@settings(deadline=None, max_examples=300)
def test_automaton_counts_equal_greedy_longest_match_counts(
    initial, continuation, words
):
    counter = PieceCounter(initial, continuation)
    expected = [count_word_pieces(word, initial, continuation) for word in words]
    # Cover both code paths: large batches are vectorized, small ones are processed word by word.
    for n_copies in (1, 40):
        assert (
            counter.word_lengths(pa.array(words * n_copies, pa.binary())).tolist()
            == expected * n_copies
        )


def test_counts_match_wordpiece_tokenizer(spark, tmp_path):
    pieces = [
        "[UNK]",
        "k",
        "kalomi",
        "lo",
        "mi",
        "tune",
        "д",
        "##a",
        "##lo",
        "##lomit",
        "##mi",
        "##ka",
        "##а",
        "##не",
    ]
    tokenizer = Tokenizer(
        models.WordPiece(
            {piece: i for i, piece in enumerate(pieces)}, unk_token="[UNK]"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(f"{tmp_path}/pieces.json")
    texts = [
        generate_prose(seed, 200, lang) for lang in ("aa", "cc") for seed in range(5)
    ]
    counts_df = count_tokens(
        create_texts_df(spark, texts),
        PieceCounter.from_tokenizer_file(f"{tmp_path}/pieces.json"),
    )
    encoded = [tokenizer.encode(text).ids for text in texts]
    assert rows(counts_df) == [
        (i, 200, len(ids), ids.count(0)) for i, ids in enumerate(encoded)
    ]


def test_byte_level_vocabulary_has_no_unknown_tokens_on_edge_case_texts(spark):
    vocab_lines = (
        Path(default_tokenizer_file())
        .with_suffix(".tiktoken")
        .read_bytes()
        .splitlines()
    )
    pieces = {base64.b64decode(line.split()[0]) for line in vocab_lines} | {
        b"<|endoftext|>"
    }
    initial_pieces = {piece[1:] for piece in pieces if piece.startswith(b" ")}
    words_per_text = [(text or "").encode().split() for text in EDGE_CASE_TEXTS]
    piece_counts = {
        word: count_word_pieces(word, initial_pieces, pieces)
        for word in set().union(*words_per_text)
    }
    counter = PieceCounter.from_tokenizer_file(default_tokenizer_file())
    assert rows(
        count_tokens(
            with_edge_case_rows(create_texts_df(spark, EDGE_CASE_TEXTS)), counter
        )
    ) == rows(
        (doc_id, len(words), sum(map(piece_counts.get, words)), 0)
        for i, words in enumerate(words_per_text)
        for doc_id in (i, i, None)
    )


def test_rejects_vocabulary_with_end_of_word_markers():
    with pytest.raises(ValueError, match="marks neither"):
        PieceCounter.from_tokenizer_file(
            Path(default_tokenizer_file()).with_name("word_bpe_49k.json")
        )
