"""Tests for the quality rules, compared with a pure-Python reference implementation."""

import re
import unicodedata
from collections import Counter

from tallymill.llm import jobs, quality
from tallymill.llm.quality import Threshold
from tests.support import assert_rows, get_physical_plan, collect_rows, sql_rows

BASE = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def base_counts(doc_id, text):
    text = text or ""
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_base_counts_for_edge_case_texts(corpus, prose):
    texts = [
        None,
        "",
        " \t\n\n \v",
        "a",
        "a a a",
        "a a a a",
        "x y 😀😀\x1c#|\r\nx\n\n \n \nx\nx\r\nx",
    ]
    rows = [
        *enumerate(texts),
        (None, "a b c d a b c"),
        (None, "a b c d a b c"),
        (3, "ab\n" * 40_000 + prose(40_000)),
    ]
    assert_rows(
        quality.assess_quality(corpus(rows)).select(BASE),
        [base_counts(*row) for row in rows],
    )


def test_each_rule_flags_its_violation(corpus, prose):
    def make_lines(template):
        return "\n".join(template.format(f"the {prose(11)}") for _ in range(10))

    clean_text = make_lines("{}.")
    violations = {
        "n_words": f"the {prose(20)}",
        "mean_word_length": clean_text + " " + "x" * 2000,
        "symbols_per_word": make_lines("{} a# b|"),
        "capital_share": clean_text.upper().replace("THE ", "the "),
        "non_letter_share": make_lines("{} 1234567890123456789012345678"),
        "stop_word_share": prose(100).replace("de ", "xe "),
        "repeat_word_share": f"{clean_text} {clean_text}".replace("\n", " "),
        "dup_line_share": clean_text + "\nmenu" * 10,
        "bullet_line_share": make_lines(" - {}"),
        "ellipsis_line_share": make_lines("{}... \r"),
    }
    docs = corpus(enumerate([clean_text, *violations.values()]))
    failed_rules = dict(
        collect_rows(quality.assess_quality(docs).select("doc_id", "failed_rules"))
    )
    assert failed_rules == dict(enumerate([[], *([rule] for rule in violations)]))
    assert_rows(quality.filter_by_quality(docs), docs.filter("doc_id = 0"))


def test_custom_threshold_bounds_are_inclusive(corpus):
    docs = corpus(enumerate(["a", "a b", "a b c", "a b c d", None]))
    assert_rows(
        quality.filter_by_quality(docs, [Threshold("n_words", 2, 3)]).select("doc_id"),
        [(1,), (2,)],
    )
    assert quality.filter_by_quality(docs, []).count() == 5


def test_job_has_no_python_udfs_or_shuffles(spark, small_dir, small_docs):
    result = jobs.quality_verdicts(spark, small_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))
    table = result.toArrow()
    assert_rows(
        collect_rows(table.select(BASE)), [base_counts(*row[:2]) for row in small_docs]
    )
    flag_counts = Counter(collect_rows(table.select(["base_failed", "kept"])))
    assert flag_counts[True, True] == 0 < flag_counts[False, False] and flag_counts[
        False, True
    ] > 0.75 * len(table)


def reference_quality_flags(doc_id, text):
    _, n_words, n_chars, n_symbols, n_dup_lines, n_repeats = base_counts(doc_id, text)
    if n_words < 50 or 2 * n_repeats > n_words:
        return doc_id, True, False
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    categories = [unicodedata.category(character) for character in "".join(words)]
    checks = [
        3 <= n_chars / n_words <= 10,
        n_symbols / n_words <= 0.1,
        categories.count("Lu") / n_chars <= 0.3,
        sum(category[0] not in "LM" for category in categories) / n_chars <= 0.3,
        sum(word in quality.ALL_STOP_WORDS for word in words) / n_words >= 0.02,
        n_dup_lines / len(lines) <= 0.4,
        sum(line.lstrip(" ")[0] in "-*•" for line in lines) / len(lines) <= 0.9,
        sum(line.rstrip(" \t\r").endswith(("...", "…")) for line in lines) / len(lines)
        <= 0.3,
    ]
    return doc_id, False, all(checks)


def test_job_matches_reference_quality_flags(spark, shared_dir):
    expected = [
        reference_quality_flags(*row)
        for row in sql_rows(shared_dir, "SELECT doc_id, text FROM documents")
    ]
    assert_rows(
        jobs.quality_verdicts(spark, shared_dir).select(
            "doc_id", "base_failed", "kept"
        ),
        expected,
    )


def test_empty_input(corpus):
    assert collect_rows(quality.assess_quality(corpus([]))) == []
