"""Tests for tokenization, the cutting-stock solver and sequence packing."""

import zlib
from collections import defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallymill.llm import cutting_stock, jobs, packing, tokens
from tests.support import assert_rows, collect_rows


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def validate_and_group_pieces(pieces, max_length):
    """Group pieces by sequence in offset order, asserting that they are contiguous and fit in ``max_length``."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        sequences[piece["sequence_id"]].append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence in sequences.values():
        *starts, end = accumulate((piece["length"] for piece in sequence), initial=0)
        assert [piece["offset"] for piece in sequence] == starts and end <= max_length
    return sequences


def test_knapsack_pricing_finds_best_patterns():
    sizes = np.array([3, 5, 7, 11])
    prices = np.array([0.14, -0.1, 0.36, 0.55])
    feasible_patterns = [
        np.array(counts)
        for counts in product(range(7), repeat=4)
        if counts @ sizes <= 20
    ]
    best_values = [
        max(counts @ prices for counts in feasible_patterns if counts[item])
        for item in range(4)
    ]
    patterns = cutting_stock.find_best_patterns(sizes, prices, 20)
    assert (
        patterns @ prices == pytest.approx(best_values)
        and (patterns @ sizes).max() <= 20
    )


def test_lp_relaxation_reaches_known_optimum():
    # Example from chapter 13 of Chvátal's Linear Programming.
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    patterns, bins = cutting_stock.solve_lp_relaxation(sizes, demand, 100)
    assert bins.sum() == pytest.approx(
        452.25, abs=0.05
    ) and bins @ patterns == pytest.approx(demand)
    assert (
        sum(
            n_bins
            for _, n_bins in cutting_stock.solve_cutting_stock(sizes, demand, 100)
        )
        == 453
    )


def test_lp_relaxation_warns_of_optimality_gap_at_iteration_limit():
    with pytest.warns(
        RuntimeWarning, match="after 1 pricings at .* bins against a lower bound of"
    ):
        cutting_stock.solve_lp_relaxation(
            np.array([14, 31, 36, 45]),
            np.array([211, 395, 610, 97]),
            100,
            max_pricings=1,
        )


@pytest.mark.parametrize("n_items", [1_000, 250_000, 10**11])
def test_plan_meets_demand_with_low_waste(n_items):
    sizes = np.arange(1, 513)
    weights = np.exp(-(np.log(sizes / 75) ** 2) / 2) / sizes
    demand = np.random.default_rng(0).multinomial(n_items, weights / weights.sum())
    sizes, demand = sizes[demand > 0], demand[demand > 0]
    plan = cutting_stock.solve_cutting_stock(sizes, demand, 512)
    assert (sum(n_bins * pattern for pattern, n_bins in plan) == demand).all()
    assert max(pattern @ sizes for pattern, _ in plan) <= 512
    assert sum(n_bins for _, n_bins in plan) <= 1.0005 * (demand @ sizes) / 512 + 2


@pytest.mark.parametrize(
    ("name", "by_word"), [(jobs.WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_full_text_encoding(corpus, name, by_word):
    texts = [
        None,
        "",
        " \v\n",
        "It's  ΟΔΟΣ İ\té ́x y\x1cz\x85   12.5!'s <|endoftext|> 🦜",
        "x" * 9000,
    ]
    tokenizer = Tokenizer.from_file(tokens.resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    expected = [
        as_bytes([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for text in texts
    ]
    assert_rows(
        tokens.tokenize(
            corpus(enumerate(texts)), tokens.resolve_tokenizer_path(name), 2, by_word
        ),
        enumerate(expected),
    )


def test_word_cache_hits_and_evictions_preserve_token_ids(
    corpus, prose, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    monkeypatch.setattr(tokens, "MEMO_BYTES", 1500)
    docs = corpus((n, prose(n % 5 * 40)) for n in range(40))
    path = tokens.resolve_tokenizer_path(jobs.WORD_TOKENIZER)
    assert_rows(
        tokens.tokenize(docs, path, 2, by_word=True), tokens.tokenize(docs, path, 2)
    )


def test_every_token_is_packed_exactly_once(frame, tiny_blocks):
    lengths = [
        1,
        50,
        51,
        100,
        4000,
        32,
        *np.random.default_rng(0).integers(1, 70, 40),
        *[7] * 40,
    ]
    rows = [
        (n, as_bytes(200 * n + np.arange(length))) for n, length in enumerate(lengths)
    ]
    rows += [rows[2], (None, rows[1][1]), (None, rows[0][1]), (98, None), (99, b"")]
    pieces = packing.cut(frame(rows, "doc_id bigint, ids binary"), 50).selectExpr(
        "*", "'x' AS size", "'y' AS rank"
    )
    assigned = packing.assign_to_sequences(pieces, 50, bins=16).cache()
    expected = [
        (n, pos // 4, ids[pos : pos + 200], "x")
        for n, ids in rows
        for pos in range(0, len(ids or b""), 200)
    ]
    assert_rows(assigned.select("doc_id", "start", "ids", "size"), expected)
    sequences = validate_and_group_pieces(assigned.toArrow().to_pylist(), 50)
    for sequence_id, n_tokens, doc_ids, _, ids in collect_rows(
        packing.assemble_sequences(assigned, 50, pad_id=9)
    ):
        padding = [9] * (0 if n_tokens.bit_count() == 1 else 50 - n_tokens)
        assert ids == b"".join(
            piece["ids"] for piece in sequences[sequence_id]
        ) + as_bytes(padding)
        assert doc_ids == [piece["doc_id"] for piece in sequences[sequence_id]]


def test_power_of_two_length_is_not_padded(frame):
    assigned = packing.assign_to_sequences(
        packing.cut(
            frame([(1, as_bytes([5, 6, 7, 8]))], "doc_id bigint, ids binary"), 10
        ),
        10,
    )
    assert collect_rows(packing.assemble_sequences(assigned, 10)) == [
        (0, 4, [1], [0], as_bytes([5, 6, 7, 8]))
    ]


def test_job_packs_all_pieces_with_low_waste(spark, small_dir, small_docs):
    tokenizer, expected = (
        Tokenizer.from_file(tokens.resolve_tokenizer_path(jobs.WORD_TOKENIZER)),
        [],
    )
    for doc_id, text, _ in small_docs:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        chunks = {
            start: ids[start : start + 4096] for start in range(0, len(ids), 4096)
        }
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(as_bytes(chunk)), len(ids))
            for start, chunk in chunks.items()
        ]
    pieces = jobs.packed_pieces(spark, small_dir).toArrow()
    assert_rows([row[:5] for row in collect_rows(pieces)], expected)
    assert (
        len(validate_and_group_pieces(pieces.to_pylist(), 4096))
        <= sum(row[2] for row in expected) / 4096 + 2
    )


def test_empty_input(corpus):
    tokenized = tokens.tokenize(
        corpus([]), tokens.resolve_tokenizer_path(jobs.WORD_TOKENIZER), 2
    )
    assert (
        collect_rows(
            packing.assemble_sequences(
                packing.assign_to_sequences(packing.cut(tokenized))
            )
        )
        == []
    )
