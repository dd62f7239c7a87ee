import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from galley.llm.double_array import DoubleArrayTrie
from galley.llm.jobs import read_table, run_sentencepiece
from galley.llm.unigram import PieceType, Piece, UnigramTokenizer, read_pieces, tokenize
from galley.session import create_literal_df
from tests.comparing import physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, evaluate_on_texts, documents, rows

SPECIAL_PIECES = [
    Piece("<unk>", kind=PieceType.UNKNOWN),
    Piece("<s>", kind=PieceType.CONTROL),
]
BYTE_PIECES = [Piece(f"<0x{byte:02X}>", kind=PieceType.BYTE) for byte in range(256)]


def cut(scores: dict[str, float], text: str) -> list[str]:
    pieces = SPECIAL_PIECES + BYTE_PIECES + [Piece(*entry) for entry in scores.items()]
    return [
        pieces[token_id].text
        for token_id in UnigramTokenizer(pieces)
        .encode_texts(pa.array([text]))[0]
        .as_py()
    ]


def as_unigram_model(pieces: list[Piece]) -> SentencePieceProcessor:
    """Serialize and load the pieces as a SentencePiece unigram model with byte fallback and whitespace preserved."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    type_codes = {
        PieceType.TEXT: 1,
        PieceType.UNKNOWN: 2,
        PieceType.CONTROL: 3,
        PieceType.BYTE: 6,
    }
    entries = (
        encode_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, type_codes[kind])
        for text, score, kind in pieces
    )
    trainer_spec = encode_field(2, b"\x18\x01\x98\x02\x01")
    normalizer_spec = encode_field(
        3, encode_field(1, b"identity") + b"\x18\x01\x20\x00"
    )
    return SentencePieceProcessor(
        model_proto=b"".join(encode_field(1, entry) for entry in entries)
        + trainer_spec
        + normalizer_spec
    )


@pytest.fixture(scope="module")
def pieces():
    return read_pieces()


@pytest.fixture(scope="module")
def tokenizer(pieces):
    return UnigramTokenizer(pieces)


@given(
    st.sets(
        st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=4).map(bytes)
    ),
    st.data(),
)
def test_trie_finds_every_key_at_every_position(keys, data):
    text = bytes(data.draw(st.lists(st.sampled_from([0, 1, 2, 97, 255]), max_size=20)))
    values = {key: index for index, key in enumerate(sorted(keys))}
    starts = np.arange(len(text))
    matches = DoubleArrayTrie(values).matches(
        np.frombuffer(text, np.uint8), starts, np.full(len(text), len(text))
    )
    expected = [
        [start, start + len(key), values[key]]
        for start in starts
        for key in keys
        if text.startswith(key, start)
    ]
    assert sorted(matches.T.tolist()) == sorted(expected)


def test_prefers_highest_total_score_over_greedy_longest_match():
    assert cut({"▁ab": -1, "c": -9, "▁a": -2, "bc": -2}, "abc") == ["▁a", "bc"]


def test_ties_are_broken_by_longest_final_piece():
    assert cut({"▁": -1, "▁a": -1, "ab": -1, "b": -1}, "ab") == ["▁", "ab"]


def test_unknown_characters_and_literal_space_markers_use_byte_fallback():
    assert cut({"▁": -1, "a": -1}, "aé▁") == [
        "▁",
        "a",
        "<0xC3>",
        "<0xA9>",
        "<0xE2>",
        "<0x96>",
        "<0x81>",
    ]


def test_pieces_may_span_words():
    assert cut({"▁a": -1, "▁b": -1, "▁a▁b": -1.5}, "a b a") == ["▁a▁b", "▁a"]


def test_lattice_chunk_size_does_not_affect_segmentation(tokenizer, monkeypatch):
    texts = pa.array(["internationalization of  é𐍈漢 " * 3, "x" * 100, ""])
    expected = tokenizer.encode_texts(texts)
    monkeypatch.setattr("galley.llm.unigram._LATTICE_CHARACTERS", 3)
    assert tokenizer.encode_texts(texts) == expected


def test_merge_ranks_are_converted_to_probabilities(pieces):
    assert sum(
        np.exp(piece.score) for piece in pieces if piece.kind is PieceType.TEXT
    ) == pytest.approx(1)


def test_segmentation_scores_match_sentencepiece(spark, tiny_dir, pieces, tokenizer):
    sample = [
        text for text, in rows(read_table(spark, tiny_dir, "documents").select("text"))
    ]
    texts = [line for text in sample for line in text.split("\n")] + [
        "  two   gaps ",
        "漢字 😀\t𐍈",
        "=" * 300,
    ]
    scores = np.array([piece.score for piece in pieces])
    actual_ids = tokenizer.encode_texts(pa.array(texts)).to_pylist()
    reference_ids = as_unigram_model(pieces).encode(texts)
    assert [scores[ids].sum() for ids in actual_ids] == pytest.approx(
        [scores[ids].sum() for ids in reference_ids], rel=1e-5
    )


@given(st.lists(st.text(st.characters(codec="utf-8") | st.sampled_from(" ▁\nthe<s>"))))
def test_arbitrary_text_round_trips(tokenizer, texts):
    assert (
        tokenizer.decode_lists(
            tokenizer.encode_texts(pa.array(texts, pa.string()))
        ).to_pylist()
        == texts
    )


def test_edge_case_texts_round_trip_through_spark(spark, tokenizer):
    result = tokenize(
        documents(spark, EDGE_CASE_TEXTS).selectExpr("*", "'old' AS token_ids"),
        tokenizer,
    )
    assert rows(result.select("round_trip").distinct()) == [(True,)]
    assert rows(
        result.filter("doc_id < 2").select("doc_id", "token_ids", "n_tokens")
    ) == [(0, None, 0), (1, [], 0)]


def test_encode_and_decode_column_functions_round_trip(spark, tokenizer):
    assert (
        evaluate_on_texts(
            spark,
            EDGE_CASE_TEXTS,
            lambda text: tokenizer.decode(tokenizer.encode(text)),
        )
        == EDGE_CASE_TEXTS
    )


def test_invalid_utf8_is_encoded_but_does_not_round_trip(spark, tokenizer):
    invalid_df = spark.sql("SELECT string(X'61FF') AS text")
    assert rows(
        tokenize(invalid_df, tokenizer).select(
            tokenizer.decode("token_ids"), "round_trip"
        )
    ) == [("a\ufffd", False)]


def test_decode_handles_special_and_invalid_token_ids(spark):
    small_tokenizer = UnigramTokenizer([*SPECIAL_PIECES, *BYTE_PIECES, Piece("▁a")])
    edge_case_ids = [[1, 258, 258], [258, 0, -1, 999, None], [2 + 0xC3]]
    ids_df = create_literal_df(spark, enumerate(edge_case_ids), "n int, ids array<int>")
    assert rows(ids_df.select("n", small_tokenizer.decode("ids"))) == [
        (0, "a a"),
        (1, "a" + " ⁇ " * 4),
        (2, "\ufffd"),
    ]


def test_vocabulary_without_byte_pieces_is_rejected():
    with pytest.raises(ValueError, match="256 bytes"):
        UnigramTokenizer([*SPECIAL_PIECES, Piece("a")])


def test_job_round_trips_every_document_without_shuffle(spark, data_dir):
    result = run_sentencepiece(spark, data_dir)
    assert "Exchange" not in physical_plan(result)
    assert (
        result.filter("round_trip").count()
        == read_table(spark, data_dir, "documents").count()
    )
