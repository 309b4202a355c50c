"""Tests for SentencePiece encoding and decoding, compared with the ``sentencepiece`` library."""

import random
import struct

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tallymill.llm import jobs, sentence_pieces
from tallymill.llm.lattice import build_suffix_array
from tests.support import assert_rows, collect_rows

EDGE_CASE_TEXTS = [
    *("", " ", "  two  spaces   ", " " * 37 + "x", "a\0b\tc\r\nd", "<s>x</s><0x41>"),
    "naïve Straße ﬁ 梦想家 🦜🦜 \U0010ffff",
    *(
        "a" * 3001,
        "=" * 77,
        "internationalization" * 400,
        "Быстрая лиса 1234567",
        "word " * 60_000,
    ),
]


def test_suffix_array():
    text = np.random.default_rng(0).choice([97, 98, 70_000], 400, p=[0.8, 0.1, 0.1])
    prefixes = [
        tuple(text[start : start + 40]) for start in build_suffix_array(text, 40)
    ]
    assert prefixes == sorted(tuple(text[start : start + 40]) for start in range(400))


def test_token_ids_match_reference_and_round_trip(corpus, piece_model):
    reference = SentencePieceProcessor(model_file=piece_model)
    rng = random.Random(0)
    random_texts = [
        reference.decode(rng.choices(range(259, limit), k=300))
        for limit in (400, 3000, 32_000)
        for _ in range(40)
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS + random_texts),
        (None, "no id"),
        (None, "no id"),
        (1, None),
    ]
    encoded = sentence_pieces.encode(corpus(rows), piece_model)
    assert_rows(
        encoded,
        [
            (doc_id, None if text is None else reference.encode(text))
            for doc_id, text in rows
        ],
    )
    assert_rows(sentence_pieces.decode(encoded, piece_model), rows)


def test_literal_whitespace_marker_does_not_round_trip(corpus, piece_model):
    verified = sentence_pieces.encode(
        corpus([(1, "a▁b"), (2, None)]), piece_model, verify=True
    )
    assert_rows(verified.drop("ids"), [(1, False), (2, True)])


def test_decodes_special_and_invalid_ids(frame, piece_model):
    reference = SentencePieceProcessor(model_file=piece_model)
    id_lists = [
        [],
        [1, 2],
        [1, 264, 0, 229, 153, 264, 2],
        [35, 264],
        [259, 264],
        [0, 264],
        [2],
    ]
    rows = [*enumerate(id_lists), (20, None), (21, [264, None, -1, 99_999])]
    expected = [
        *enumerate(map(reference.decode_ids, id_lists[1:]), 1),
        (0, ""),
        (20, None),
        (21, "a ⁇  ⁇  ⁇ "),
    ]
    assert_rows(
        sentence_pieces.decode(
            frame(rows, "doc_id bigint, ids array<int>").coalesce(1), piece_model
        ),
        expected,
    )


def write_unigram_model(path, scores):
    def serialize_piece(text, score, piece_type):
        body = b"\x0a%c%s\x15%s\x18%c" % (
            len(text.encode()),
            text.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%s" % (len(body), body)

    path.write_bytes(
        serialize_piece("<unk>", 0, 2)
        + b"".join(serialize_piece(text, score, 1) for text, score in scores.items())
    )
    return str(path)


@pytest.mark.parametrize("extra", [[], ["b▁a"]])
def test_unigram_model_selects_highest_scoring_path(corpus, tmp_path, extra):
    rng = random.Random(4)
    scores = {
        text: -rng.uniform(1, 6)
        for text in ["▁", "a", "b", "c", "ab", "bc", "▁a", "cab", *extra]
    }
    path = write_unigram_model(tmp_path / "unigram.model", scores)
    texts = ["".join(rng.choices("aabbcc  x", k=40)) for _ in range(60)]
    reference = SentencePieceProcessor(path)
    assert_rows(
        sentence_pieces.encode(corpus(enumerate(texts)), path),
        enumerate(map(reference.encode, texts)),
    )


@pytest.mark.parametrize("lattice_bytes", [9, sentence_pieces.LATTICE_BYTES])
def test_unigram_tie_breaking_matches_reference(
    corpus, tmp_path, monkeypatch, lattice_bytes
):
    monkeypatch.setattr(sentence_pieces, "LATTICE_BYTES", lattice_bytes)
    rng = random.Random(4)
    pieces = ["▁", "aba", "a", "b", "ab", "ba", "aa"]
    path = write_unigram_model(
        tmp_path / "tied.model", {text: -len(text) for text in pieces}
    )
    texts = ["".join(rng.choices("aaabbxx", k=40)) for _ in range(30)]
    reference = SentencePieceProcessor(path)
    assert_rows(
        sentence_pieces.encode(corpus(enumerate(texts)), path),
        enumerate(map(reference.encode, texts)),
    )


def test_words_exceeding_lattice_size_match_reference(corpus, piece_model, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "LATTICE_BYTES", 101)
    reference = SentencePieceProcessor(model_file=piece_model)
    rng = random.Random(1)
    texts = [
        f"one {rng.randbytes(300).hex()} two",
        "b" + "a" * 700,
        "internationalization" * 30,
        "🦜梦" * 99,
        "é" * 60,
    ]
    assert_rows(
        sentence_pieces.encode(corpus(enumerate(texts)), piece_model),
        enumerate(map(reference.encode, texts)),
    )


def test_job_matches_reference(spark, small_dir, small_docs, piece_model):
    reference = SentencePieceProcessor(model_file=piece_model)
    expected = [
        (doc_id, len(ids := reference.encode(text)), ids, True)
        for doc_id, text, _ in small_docs
    ]
    assert_rows(jobs.sentence_piece_ids(spark, small_dir), expected)


def test_empty_input(corpus, piece_model):
    assert (
        collect_rows(
            sentence_pieces.decode(
                sentence_pieces.encode(corpus([]), piece_model), piece_model
            )
        )
        == []
    )
