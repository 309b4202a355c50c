"""Tests for substring deduplication, compared with brute-force counting of every sliding window."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import jobs, suffix_dedup
from tallymill.llm.suffix_runs import AHEAD, BEHIND, RunLayout, multikey_quicksort
from tests.support import assert_rows


def duplicate_byte_masks(texts, min_length):
    counts = Counter(
        text[pos : pos + min_length]
        for text in texts
        for pos in range(len(text) - min_length + 1)
    )
    masks = [bytearray(len(text)) for text in texts]
    for text, mask in zip(texts, masks):
        for pos in range(len(text) - min_length + 1):
            if counts[text[pos : pos + min_length]] > 1:
                mask[pos : pos + min_length] = b"\1" * min_length
    return masks


def brute_force_dedup(rows, min_length):
    texts = [(row[1] or "").encode() for row in rows]
    for row, text, mask in zip(rows, texts, duplicate_byte_masks(texts, min_length)):
        removed_spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", mask)
        ]
        parts = [text[run.start() : run.end()] for run in re.finditer(b"\0+", mask)]
        yield row[0], len(text), removed_spans, b"".join(parts), "".join(
            part.decode(errors="ignore") for part in parts
        )


def assert_matches_brute_force(corpus, rows, min_length):
    assert_rows(
        suffix_dedup.remove_duplicate_substrings(corpus(rows), min_length),
        brute_force_dedup(rows, min_length),
    )


@pytest.mark.parametrize("n_rows", [0, 1, 500])
def test_multikey_quicksort(n_rows):
    strings = np.random.default_rng(1).choice(
        np.array([0, 200], np.uint8), (n_rows, 24), p=[0.93, 0.07]
    )
    assert list(map(bytes, strings[multikey_quicksort(strings)])) == sorted(
        map(bytes, strings)
    )


@pytest.mark.parametrize("side", [AHEAD, BEHIND])
@pytest.mark.parametrize("length", [1, 2, 7, 16, 21, 70])
def test_single_bucket_finds_all_duplicate_windows(length, side):
    rng = random.Random(length)
    layout = RunLayout(length)
    texts = [
        bytes(rng.choices(b"\0ab", [1, 12, 1], k=size))
        for size in (0, 5, 69, 70, 300, 40_000, 90)
    ]
    keys = np.arange(len(texts))
    runs = np.concatenate(
        list(
            layout.cut(
                pa.record_batch({"id_key": keys, "text_key": keys, "text": texts})
            )
        )
    )
    masks = [bytearray(len(text)) for text in texts]
    for doc_index, _, start, end in zip(*layout.repeated(runs, side).values()):
        masks[doc_index][start:end] = b"\1" * (end - start)
    assert masks == duplicate_byte_masks(texts, length)


def test_edge_case_rows_and_min_length_boundary(corpus, prose):
    passage = prose(200).replace("é", "e")
    duplicate_text = prose(100)
    split_text = prose(200).replace("é", "e")
    texts = [
        *(
            None,
            "",
            "short",
            "short",
            "z" * 400,
            "y" * 401,
            "é" * 150_000,
            "ab " * 500 + prose(20_000) + "ab " * 140,
        ),
        *(
            f"1{passage[:400]}2",
            f"3{passage[:400]}4",
            f"5{passage[500:899]}6",
            f"7{passage[500:899]}8",
        ),
        *(
            split_text[:300],
            split_text[300:600],
            split_text[:600],
            f"ä{duplicate_text[::-1]}ä",
            f"Ĥ{duplicate_text[::-1]}ö",
        ),
    ]
    assert_matches_brute_force(
        corpus,
        [
            *enumerate(texts),
            (None, duplicate_text),
            (None, duplicate_text),
            (None, prose(90)),
            (4, prose(90)),
        ],
        400,
    )


def test_common_passages_across_many_buckets(corpus, prose, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "RUNS_PER_SAMPLE", 3)
    rng = random.Random(3)
    passage = prose(30)
    duplicate_text = prose(40)

    def make_noise():
        return "".join(rng.choices("ab", [6, 1], k=rng.randint(0, 25)))

    texts = [
        make_noise()
        + passage[rng.choice([0, 9]) : rng.choice([40, 55, 150])]
        + make_noise()
        for _ in range(200)
    ]
    assert_matches_brute_force(
        corpus, list(enumerate(texts + [duplicate_text] * 60)), 50
    )


def test_partially_removed_multibyte_characters_are_dropped(corpus):
    # These characters share leading or trailing UTF-8 bytes, so duplicate spans start and end mid-character.
    rng = random.Random(5)
    assert_matches_brute_force(
        corpus,
        [(doc_id, "".join(rng.choices("aéèĩ€₫😀😁🙀", k=12))) for doc_id in range(40)],
        7,
    )


def test_job_matches_brute_force(spark, small_dir, small_docs):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
            text,
            spans,
        )
        for doc_id, size, spans, retained_bytes, text in brute_force_dedup(
            small_docs, 400
        )
    ]
    assert_rows(jobs.repeated_bytes_report(spark, small_dir), expected)


def test_empty_input(corpus):
    assert_matches_brute_force(corpus, [], 400)
