"""Tests for byte-level BPE against ``tiktoken`` and a reference implementation that merges one pair at a time."""

import base64
import hashlib
import random
import unicodedata
from itertools import batched, pairwise, product

import pyarrow as pa
import pytest
import tiktoken

from tallymill.llm import byte_pairs, jobs, merge_tree
from tallymill.llm.merge_tree import Vocabulary
from tallymill.llm.tokens import resolve_tokenizer_path
from tests.support import assert_rows, get_physical_plan, collect_rows

BYTES = [bytes([byte]) for byte in range(256)]


def load_tiktoken_encoding(name=jobs.BYTE_RANKS):
    with open(resolve_tokenizer_path(name), "rb") as ranks_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_file)
        }
    return tiktoken.Encoding(
        name, pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_bpe_encode(piece, ranks):
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while merges := [
        (ranks[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in ranks
    ]:
        i = min(merges)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


def as_lists(ragged):
    return [
        ragged.values[start:stop].tolist() for start, stop in pairwise(ragged.offsets)
    ]


@pytest.mark.parametrize("leaf_bytes", [1, 3, merge_tree.LEAF_BYTES])
def test_encode_matches_reference_for_random_ranks(monkeypatch, leaf_bytes):
    monkeypatch.setattr(merge_tree, "LEAF_BYTES", leaf_bytes)
    monkeypatch.setattr(merge_tree, "SLICE_BYTES", 500)
    rng = random.Random(leaf_bytes)
    words = [
        bytes(letters)
        for length in range(2, 7)
        for letters in product(b"ab", repeat=length)
    ]
    for _ in range(30):
        # Randomize the ranks to cover tied merges, overlapping merges, and merges that enable lower-rank ones.
        ranks = {
            token: rank
            for rank, token in enumerate(
                BYTES + rng.sample(words, rng.randint(0, len(words)))
            )
        }
        pieces = [
            bytes(rng.choices(b"ab", k=rng.randint(0, 9))) * rng.randint(1, 9)
            for _ in range(60)
        ]
        vocabulary = Vocabulary(ranks)
        token_ids = vocabulary.encode(pa.array(pieces))
        assert as_lists(token_ids) == [
            reference_bpe_encode(piece, ranks) for piece in pieces
        ]
        assert list(map(bytes, as_lists(vocabulary.decode(token_ids)))) == pieces


def test_joining_chunks_reencodes_only_boundary_window(monkeypatch):
    vocabulary = Vocabulary.read(resolve_tokenizer_path(jobs.BYTE_RANKS))
    encoded_chunks = []
    original_encode = vocabulary._from_scratch
    monkeypatch.setattr(
        vocabulary,
        "_from_scratch",
        lambda strings: encoded_chunks.extend(as_lists(strings))
        or original_encode(strings),
    )
    word = "".join(random.Random(0).choices("abcdefghijklmnop", k=20_000))
    assert as_lists(vocabulary.encode(pa.array([word]))) == [
        load_tiktoken_encoding().encode_ordinary(word)
    ]
    assert max(map(len, encoded_chunks)) < 100


@pytest.mark.parametrize("name", [jobs.BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_texts_match_tiktoken_and_round_trip(corpus, prose, name):
    assigned_chars = (
        chr(code_point)
        for code_point in range(0x3100)
        if unicodedata.category(chr(code_point)) != "Cn"
    )
    texts = [
        *(
            None,
            "",
            " ",
            "it's  <|endoftext|> I'LL 12 345\r\n\n\t x\x1c\x85\xa0 ",
            "日本語のテキスト 👩‍👩‍👧 é\x00",
        ),
        *(
            "b" + "a" * 30_001,
            "ab" * 9_000,
            " " * 5_000 + "=" * 7_777,
            prose(20_000),
            "a".join(assigned_chars),
        ),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    encoded_df = byte_pairs.encode(corpus(rows), resolve_tokenizer_path(name))
    assert_rows(
        encoded_df,
        [
            (doc_id, load_tiktoken_encoding(name).encode_ordinary(text or ""))
            for doc_id, text in rows
        ],
    )
    assert_rows(
        byte_pairs.decode(encoded_df, resolve_tokenizer_path(name)),
        [(doc_id, (text or "").encode()) for doc_id, text in rows],
    )


def test_unicode_pretokenization_matches_tiktoken(corpus):
    # The contraction is a single token after a letter or digit, and is split after any other character.
    code_points = [
        code_point for code_point in range(0x40000) if not 0xD800 <= code_point < 0xE000
    ]
    rows = list(
        enumerate(
            "".join(f"{chr(code_point)}'s" for code_point in batch)
            for batch in batched(code_points, 4096)
        )
    )
    encoded_df = byte_pairs.encode(
        corpus(rows), resolve_tokenizer_path(jobs.BYTE_RANKS)
    )
    encoding = load_tiktoken_encoding()
    token_ids_by_doc = dict(zip(*encoded_df.toArrow().to_pydict().values()))
    assert [
        doc_id
        for doc_id, text in rows
        if token_ids_by_doc[doc_id] != encoding.encode_ordinary(text)
    ] == []


def test_decode_handles_partial_characters_and_rejects_invalid_ids(frame):
    partial_ids = load_tiktoken_encoding().encode_ordinary("👩")[:1]
    schema = "doc_id bigint, ids array<bigint>"
    decoded_df = byte_pairs.decode(
        frame([(1, partial_ids), (2, None)], schema),
        resolve_tokenizer_path(jobs.BYTE_RANKS),
    )
    assert_rows(
        decoded_df, [(1, load_tiktoken_encoding().decode_bytes(partial_ids)), (2, b"")]
    )
    for invalid_ids in ([50256], [-1], [None]):
        with pytest.raises(Exception, match="ids must lie between 0 and 50255"):
            collect_rows(
                byte_pairs.decode(
                    frame([(1, invalid_ids)], schema),
                    resolve_tokenizer_path(jobs.BYTE_RANKS),
                )
            )


def test_job_matches_tiktoken_without_shuffle(spark, small_dir, small_docs):
    encoding, expected = load_tiktoken_encoding(), []
    for doc_id, text, _ in small_docs:
        token_ids = encoding.encode_ordinary(text)
        digests = (
            hashlib.sha256(payload.encode()).hexdigest()
            for payload in (" ".join(map(str, token_ids)), text)
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert_rows(result_df := jobs.byte_pair_digests(spark, small_dir), expected)
    assert "Exchange" not in get_physical_plan(result_df)


def test_empty_input(corpus):
    path = resolve_tokenizer_path(jobs.BYTE_RANKS)
    assert (
        collect_rows(byte_pairs.decode(byte_pairs.encode(corpus([]), path), path)) == []
    )
