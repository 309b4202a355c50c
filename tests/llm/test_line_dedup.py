"""Tests for line and paragraph deduplication."""

import re
import unicodedata
from itertools import compress

import pytest

from tallymill.llm import jobs, line_dedup
from tests.support import assert_rows, collect_rows, sql_rows


def collect_rows_with_spans(df):
    return [
        (*row[:3], [(span["start"], span["end"]) for span in row[3]])
        for row in collect_rows(df)
    ]


def test_keeps_first_occurrence(corpus):
    rows = [
        (5, "Größe matters\nok\nown line five\nown  LINE five"),
        (2, "ok\nGRÖSSE   matters\r\nok\n"),
        (None, "own line five\nwithout an id"),
        (7, None),
        (8, ""),
        (9, "twice the row\n"),
        (9, "twice the row\n"),
        (10, "twice the row"),
    ]
    expected = [
        (5, "own line five\n", 33, [(0, 19), (33, 47)]),
        (2, "ok\nGRÖSSE   matters\r\n", 3, [(22, 25)]),
        (None, "without an id", 14, [(0, 14)]),
        (7, None, 0, []),
        (8, "", 0, []),
        (9, "twice the row\n", 0, []),
        (9, "twice the row\n", 0, []),
        (10, "", 13, [(0, 13)]),
    ]
    assert_rows(
        collect_rows_with_spans(
            line_dedup.find_duplicate_units(corpus(rows), min_chars=5)
        ),
        expected,
    )


def test_paragraph_dedup_preserves_other_columns(corpus):
    docs_df = corpus([(1, "a b\nc d\n \n\nfirst"), (2, "a b\n\na b c\nd\n\nsecond")])
    deduped_df = line_dedup.drop_duplicate_units(docs_df, ["paragraph"], 1)
    assert deduped_df.columns == docs_df.columns
    expected = [(1, "a b\nc d\n \n\nfirst", "extra"), (2, "a b\n\nsecond", "extra")]
    assert_rows(deduped_df.select("doc_id", "text", "kept"), expected)


def test_sentence_dedup_removes_duplicate_passage_within_line(corpus):
    passage = "The first sentence of it. Oh! And thé second sentence. "
    docs_df = corpus(
        [
            (1, f"One way to begin. {passage}One end."),
            (2, f"Another way to begin. {passage}Oh!\nOh!"),
        ]
    )
    _, second_row = sorted(
        collect_rows_with_spans(line_dedup.find_duplicate_units(docs_df, min_chars=10))
    )
    assert second_row == (2, "Another way to begin. Oh!\nOh!", 56, [(22, 78)])
    assert collect_rows(
        line_dedup.find_duplicate_units(docs_df, ["line"], 10).select("n_removed")
    ) == [(0,), (0,)]


def test_deduplicates_short_footer(corpus):
    # The footer is synthetic test data.
    texts = [f"page {page_no}\nAll rights reserved.\n" for page_no in range(3)]
    deduped_df = line_dedup.drop_duplicate_units(corpus(enumerate([*texts, "x\n" * 5])))
    assert_rows(
        deduped_df.select("doc_id", "text"),
        enumerate([texts[0], "page 1\n", "page 2\n", "x\n"]),
    )


def test_removes_long_duplicate_passage_of_short_lines(corpus, prose):
    lines = [f"{prose(3)}\n" for _ in range(20)]
    passage = "".join(lines)
    assert len(passage.split()) > 50 and max(map(len, lines)) < line_dedup.MIN_CHARS
    result_df = line_dedup.find_duplicate_units(
        corpus([(1, f"first\n{passage}"), (2, f"second\n{passage}end")])
    )
    assert_rows(
        result_df.select("doc_id", "text"),
        [(1, f"first\n{passage}"), (2, "second\nend")],
    )


def test_preserves_blank_lines_and_short_sentences_within_lines(corpus, prose):
    rows = [
        (doc_id, f"Yes. {prose(20)}. Yes.\n\n \n{prose(20)}") for doc_id in range(2)
    ]
    assert_rows(
        line_dedup.find_duplicate_units(corpus(rows)).select("doc_id", "text"), rows
    )


def test_deduplicates_very_long_document(corpus):
    text = "".join(f"line {i}\nthe same line\n" for i in range(30_000))
    ((_, deduped_text, n_removed, spans),) = collect_rows_with_spans(
        line_dedup.find_duplicate_units(corpus([(1, text)]), min_chars=1)
    )
    assert (
        deduped_text.count("same"),
        deduped_text.count("\n"),
        n_removed,
        len(spans),
    ) == (1, 30_001, 14 * 29_999, 29_999)


def test_job_matches_sequential_reference(spark, small_dir, small_docs):
    seen, expected = set(), []
    for doc_id, text, _ in sorted(small_docs):
        deduped_text = ""
        for line in re.findall("[^\n]*\n?", text):
            dedup_key = line_dedup.normalise(line)
            deduped_text += line if not dedup_key or dedup_key not in seen else ""
            seen.add(dedup_key)
        expected.append(
            (doc_id, deduped_text, len(text.encode()) - len(deduped_text.encode()))
        )
    assert any(row[2] for row in expected)
    assert_rows(
        jobs.deduplicated_lines(spark, small_dir, ["line"]).drop("removed"), expected
    )


@pytest.mark.parametrize("end", ["\n", "\r\n", "\n\n  "])
def test_preserves_line_break_unless_entire_line_is_removed(corpus, prose, end):
    first, second, unique = (f"{prose(12)}." for _ in range(3))
    texts = [
        f"{first} {second}",
        f"{unique} {first}{end}Heading",
        f"{second} {first}\nRest",
    ]
    deduped_df = line_dedup.drop_duplicate_units(corpus(enumerate(texts))).select(
        "doc_id", "text"
    )
    assert_rows(deduped_df, enumerate([texts[0], f"{unique} {end}Heading", "Rest"]))


def reference_line_dedup(docs):
    def normalise(unit):
        return " ".join(unicodedata.normalize("NFKC", unit).casefold().split())

    seen_lines, seen_sentences = set(), set()
    for doc_id, text, _ in sorted(docs):
        keep_mask = []
        for line in re.findall("[^\n]*\n|[^\n]+", text):
            line_mask = []
            group = []
            sentences = re.findall(r"(?s).*?(?:[.!?]\s+|[。！？])|.+", line)
            for sentence_no, sentence in enumerate(sentences, 1):
                group.append(sentence)
                if len(normalise(sentence)) >= 32 or sentence_no == len(sentences):
                    dedup_key = " ".join(map(normalise, group))
                    line_mask += [
                        len(dedup_key) < 32 or dedup_key not in seen_sentences
                    ] * len("".join(group))
                    seen_sentences.add(dedup_key)
                    group = []
            if normalise(line) and normalise(line) in seen_lines:
                line_mask = [False] * len(line)
            elif any(line_mask):
                content_length = len(re.sub(r"\r?\n", "", line))
                line_mask[content_length:] = [True] * (len(line) - content_length)
            seen_lines.add(normalise(line))
            keep_mask += line_mask
        byte_mask = b"".join(
            bytes([keep]) * len(char.encode()) for char, keep in zip(text, keep_mask)
        )
        yield doc_id, "".join(compress(text, keep_mask)), byte_mask.count(0), [
            match.span() for match in re.finditer(b"\0+", byte_mask)
        ]


def test_job_with_defaults_matches_sequential_reference(spark, shared_dir):
    docs = sql_rows(shared_dir, "SELECT doc_id, text, lang FROM documents")
    assert_rows(
        collect_rows_with_spans(jobs.deduplicated_lines(spark, shared_dir)),
        reference_line_dedup(docs),
    )


def test_empty_input(corpus):
    assert collect_rows(line_dedup.find_duplicate_units(corpus([]))) == []
