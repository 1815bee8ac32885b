"""Tests for SentencePiece encoding: optimal segmentation, incremental output and round trips."""

from __future__ import annotations

import os
import pickle
import random
import struct
from itertools import cycle, islice, pairwise

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import pieces
from millrace.llm.corpus import MODEL_FILE, load_tokenizer, read_table
from millrace.llm.pieces import PieceModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    get_physical_plan,
    generate_words,
    with_conflicting_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    " two  spaces ",
    "▁marked▁ <s> <0x41>",
    "梦中的世界，ﬁn\r\n",
    "one",
    " " * 40,
]


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return load_tokenizer()


@pytest.fixture(scope="module")
def package() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=4), st.integers(-9, -1), min_size=1
    ),
    st.text("abc", max_size=80),
)
def test_streaming_matches_full_viterbi_search(scores, text):
    tokens = ["?", *scores]
    vocabulary = {
        piece: (tokens.index(piece), score) for piece, score in scores.items()
    }
    unigram_model = PieceModel(
        vocabulary,
        [token.encode() for token in tokens],
        unknown_id=0,
        leading_space=False,
    )
    best_paths = [(0.0, [])]
    for end in range(1, len(text) + 1):
        lookup = {text[end - 1]: (0, unigram_model.fallback_score), **vocabulary}
        candidates = [
            (best_paths[start], lookup[text[start:end]])
            for start in range(end)
            if text[start:end] in lookup
        ]
        paths = [
            (prefix_score + score, [*ids, token_id])
            for (prefix_score, ids), (token_id, score) in candidates
        ]
        best_paths.append(max(paths, key=lambda path: path[0]))
    assert (
        list(unigram_model.stream_ids(text))
        == unigram_model.encode_batch(pa.array([text]))[0].tolist()
        == best_paths[-1][1]
    )


@settings(deadline=None, max_examples=500)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=4), st.integers(-5, -1), min_size=1
    ),
    st.text("abc", max_size=80),
)
def test_streaming_matches_naive_bpe(scores, text):
    tokens = ["?", *scores]
    vocabulary = {
        piece: (tokens.index(piece), score) for piece, score in scores.items()
    }
    bpe_model = PieceModel(
        vocabulary,
        [token.encode() for token in tokens],
        0,
        leading_space=False,
        by_merges=True,
    )
    symbols = list(text)
    while merges := [
        (-scores[a + b], pos)
        for pos, (a, b) in enumerate(pairwise(symbols))
        if a + b in scores
    ]:
        _, pos = min(merges)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    expected = [tokens.index(symbol) if symbol in scores else 0 for symbol in symbols]
    assert (
        list(bpe_model.stream_ids(text))
        == bpe_model.encode_batch(pa.array([text]))[0].tolist()
        == expected
    )


@settings(deadline=None, max_examples=500)
@given(
    st.text(st.characters(codec="utf-8", exclude_characters="▁"))
    | st.text("  -=.\nthe", max_size=200)
)
def test_bpe_ids_match_sentencepiece(model, package, text):
    assert model.encode_batch(pa.array([text]))[0].tolist() == package.encode(text)


def test_ids_are_unchanged_after_pickling_and_cache_overflow(
    model, package, monkeypatch
):
    monkeypatch.setattr("millrace.llm.merge_order._MOST_PAIRS", 7)
    monkeypatch.setattr("millrace.llm.pieces._MOST_CACHED_BYTES", 1000)
    unpickled_model = pickle.loads(pickle.dumps(model))
    for text in [
        "Unbelievably long-winded, überall 梦中",
        "x" * 100,
        "streamingwithoutanyspaces",
    ] * 2:
        assert unpickled_model.encode_batch(pa.array([text]))[
            0
        ].tolist() == package.encode(text)


def test_ids_match_sentencepiece_for_all_documents(spark, data_dir, model, package):
    encoded = pieces.encode(
        read_table(spark, data_dir, "documents").where("text IS NOT NULL"), model
    ).toArrow()
    assert encoded["token_ids"].to_pylist() == package.encode(
        encoded["text"].to_pylist()
    )


def test_unigram_ids_match_sentencepiece(tmp_path):
    def encode_field(field_number: int, content: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(content)]) + content

    def encode_piece(text: str, score: float, piece_type: int = 1) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    # Build a synthetic model file with random pieces and scores. The model preserves all whitespace.
    rng = random.Random(15)
    tokens = {
        "▁" * rng.randint(0, 1) + "".join(rng.choices("abé", k=rng.randint(1, 5)))
        for _ in range(150)
    }
    piece_protos = [
        encode_piece(token, -rng.randint(4096, 65536) / 4096)
        for token in sorted(tokens | {*"abé▁"})
    ]
    (tmp_path / "unigram.model").write_bytes(
        b"".join(
            [encode_piece("<unk>", 0, 2), *piece_protos, encode_field(3, b"\x20\x00")]
        )
    )

    texts = ["".join(rng.choices("aabbé ", k=rng.randint(0, 120))) for _ in range(300)]
    ids, offsets = PieceModel.load(tmp_path / "unigram.model").encode_batch(
        pa.array(texts)
    )
    reference = sentencepiece.SentencePieceProcessor(
        model_file=str(tmp_path / "unigram.model")
    )
    assert [
        ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == reference.encode(texts)


def test_emits_ids_incrementally_for_unbounded_input(model):
    consumed = []
    char_stream = (
        consumed.append(character) or character
        for character in cycle("streamingwithoutanyspaces")
    )
    emitted = b"".join(
        model.surfaces.take(
            list(islice(model.stream_ids(char_stream), 1000))
        ).to_pylist()
    )
    assert (
        "".join(consumed).encode().startswith(emitted)
        and len(consumed) - len(emitted) <= 2 * model.window
    )


def test_texts_round_trip_through_spark_and_sentencepiece_decoders(
    spark, model, package
):
    texts = [*TEXTS, " ".join(generate_words(random.Random(6), 30_000))]
    docs_df = with_conflicting_columns(
        create_df(spark, [(None, text) for text in texts]), "token_ids", "0"
    )
    encoded_df = pieces.encode(docs_df, model, verify=True)
    assert get_physical_plan(encoded_df).count("ArrowEvalPython") == 1
    rows = encoded_df.collect()
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids or ()) for row in rows
    )
    assert [row.token_ids for row in rows[:2]] == [None, []]
    assert [package.decode(row.token_ids) for row in rows[2:]] == texts[2:]
    assert [
        row.text for row in pieces.decode(encoded_df.drop("text"), model).collect()
    ] == texts
    assert all(
        row.token_ids == package.encode(row.text)
        for row in rows[1:]
        if "▁" not in row.text
    )


def test_decodes_special_and_invalid_ids(spark, model):
    ids_df = create_df(
        spark,
        [([1, 2],), ([None, 10**6, -1],), ([model.byte_ids[0xFF]],)],
        "token_ids array<int>",
    )
    assert [row.text.split() for row in pieces.decode(ids_df, model).collect()] == [
        [],
        ["⁇"] * 3,
        ["\ufffd"],
    ]


def test_handles_empty_input(spark, model):
    assert (
        pieces.decode(pieces.encode(create_df(spark, []), model), model).collect() == []
    )
