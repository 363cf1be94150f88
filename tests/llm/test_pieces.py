"""Tests for SentencePiece tokenization against the reference library and exhaustive segmentation."""

import os
import random
import struct
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from layerwise.llm import queries
from layerwise.llm.piece_model import SPACE_MARK, SentencePieceModel
from layerwise.llm.pieces import Tokenizer, add_tokens
from layerwise.llm.runtime import stage
from tests.helpers import physical_plan, collect_sorted_rows, run_sql
from tests.llm.corpora import make_corpus, random_text

FRAGMENTS = [
    " ",
    "    ",
    "\n",
    "\r\n",
    "\0",
    "a",
    "the",
    "ing",
    "é",
    "=",
    "--",
    "1",
    "<s>",
    "梦",
]


@pytest.fixture(scope="module")
def bpe():
    proto = Path(
        os.environ["TOKENIZER_DIR"], queries.SENTENCEPIECE_MODEL_FILE
    ).read_bytes()
    return SentencePieceModel(proto), SentencePieceProcessor(model_proto=proto)


def make_model_file(
    scores: dict[str, float], *, user_defined=(), unused=(), is_bpe=False
) -> bytes:
    """The file of a model that is made up for the tests."""

    def encode_field(field_number, content):
        return bytes([field_number << 3 | 2, len(content)]) + content

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(text, score, 1) for text, score in scores.items()),
    ]
    pieces += [encode_piece(text, 0, 4) for text in user_defined] + [
        encode_piece(text, 0, 5) for text in unused
    ]
    return (
        b"".join(pieces)
        + encode_field(2, bytes([0x18, 2 if is_bpe else 1]))
        + encode_field(3, b"")
    )


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map("".join)
)
def test_bpe_model_matches_reference_and_round_trips(bpe, text):
    model, reference = bpe
    for texts in ([text], [text] * 30):
        ids = model.encode(texts)
        assert model.decode(ids) == texts
        assert SPACE_MARK in text or ids.to_pylist() == [reference.encode(text)] * len(
            texts
        )


@pytest.mark.parametrize("letters", ["ab", f"ab{SPACE_MARK}"])
def test_unigram_model_finds_optimal_segmentation(letters):
    rng = random.Random(letters)
    pieces = ["".join(rng.choices(letters, k=rng.randint(2, 5))) for _ in range(30)]
    scores = {piece: -rng.uniform(1, 9) for piece in ["a", "b", SPACE_MARK, *pieces]}
    proto = make_model_file(scores)
    model = SentencePieceModel(proto)
    reference = SentencePieceProcessor(model_proto=proto)

    @cache
    def best_score(text):
        prefixes = (piece for piece in scores if text.startswith(piece))
        return max(
            (scores[piece] + best_score(text[len(piece) :]) for piece in prefixes),
            default=0,
        )

    for _ in range(200):
        text = "".join(rng.choices("aabb ", k=rng.randrange(20)))
        [ids] = model.encode([text]).to_pylist()
        assert sum(map(reference.get_score, ids)) == pytest.approx(
            best_score(reference.normalize(text))
        )
        assert model.encode([text] * 30).to_pylist() == [ids] * 30
        assert model.decode(model.encode([text])) == [" ".join(text.split())]
    assert model.encode(["a??b ?", "?"]).to_pylist() == reference.encode(
        ["a??b ?", "?"]
    )


@pytest.mark.parametrize("is_bpe", [False, True])
def test_user_defined_pieces_are_not_split(is_bpe):
    pieces = [
        "a<",
        "ab",
        ">a",
        "ba",
        f"{SPACE_MARK}a",
        "aba",
        "a",
        "b",
        "<",
        ">",
        SPACE_MARK,
    ]
    scores = {piece: -(rank**0.5) for rank, piece in enumerate(pieces, start=2)}
    proto = make_model_file(
        scores, user_defined=["<a>", "<a>b", "<x>", "#"], is_bpe=is_bpe
    )
    model = SentencePieceModel(proto)
    reference = SentencePieceProcessor(model_proto=proto)
    rng, fragments = random.Random(0), ["a", "b", " a", "<", ">", "<a>", "<x>", "#"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(9))).strip() for _ in range(500)
    ]
    assert model.encode(texts).to_pylist() == reference.encode(texts)
    assert [model.encode([text])[0].as_py() for text in texts] == reference.encode(
        texts
    )
    assert model.decode(model.encode(texts)) == texts


def test_rejects_model_with_unused_pieces():
    with pytest.raises(ValueError, match="ordinary pieces"):
        SentencePieceModel(make_model_file({"a": -1.0}, unused=["<x>"]))


def test_edge_case_rows_round_trip_exactly(spark, bpe, capsys):
    texts = [
        "",
        " ",
        f"{SPACE_MARK} {SPACE_MARK}x",
        "x" * 50_000,
        random_text(0, 100_000),
        "a",
        "a",
    ]
    tokens_df = queries.tokenize_and_verify(
        make_corpus(spark, [(None, None), *((1, text) for text in texts)])
    )
    actual = collect_sorted_rows(
        tokens_df, "doc_id", "n_tokens", "token_ids", "round_trip"
    )
    assert actual[:2] == [(None, None, None, True), (1, 0, [], True)]
    assert sorted(bpe[1].decode(row[2]) for row in actual[2:]) == sorted(texts[1:])
    assert all(row[3] for row in actual)
    assert physical_plan(tokens_df, capsys).count(") ArrowEvalPython") == 1


def test_decodes_stored_and_external_token_ids(spark, bpe):
    tokenizer = Tokenizer(spark, bpe[1].serialized_model_proto())
    docs_df = make_corpus(spark, enumerate([None, "", " two  words\n😀"]))
    staged_df = stage(docs_df.select("text", tokenizer.encode("text").alias("ids")))
    assert all(
        text == decoded
        for text, decoded in staged_df.select("text", tokenizer.decode("ids")).collect()
    )
    external_ids_df = spark.sql("SELECT array(1, 264, NULL, 99999, 2) AS ids")
    assert external_ids_df.select(tokenizer.decode("ids")).first()[0] == bpe[1].decode(
        [264, 0, 0]
    )


def test_lossy_tokenization_reports_failed_round_trip(spark):
    tokenizer = Tokenizer(spark, make_model_file({"a": -1.0, SPACE_MARK: -1.0}))
    tokens_df = add_tokens(
        make_corpus(spark, enumerate(["a a", "a  a", "b"])), tokenizer
    )
    assert collect_sorted_rows(tokens_df, "doc_id", "round_trip") == [
        (0, True),
        (1, False),
        (2, False),
    ]


def test_piece_tokens_query_matches_reference(spark, sample_dir, bpe):
    docs = collect_sorted_rows(
        run_sql(sample_dir, "SELECT doc_id, text FROM documents")
    )
    assert collect_sorted_rows(
        queries.piece_tokens(spark, sample_dir), "doc_id", "token_ids"
    ) == [(doc_id, bpe[1].encode(text)) for doc_id, text in docs]


def test_empty_corpus_returns_no_rows(spark):
    assert queries.tokenize_and_verify(make_corpus(spark, [])).collect() == []
