"""Rule-based quality filtering: a table of thresholds, compiled into one expression of built-in functions.

The rules follow those of Rae et al. (2021). Words are the runs of characters other than ASCII white space, and
lines are the parts between line feeds that hold a word. Nothing is shuffled, and the work per text is n log n.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    ltrim,
    regexp_count,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from tallymill.functions.columns import let
from tallymill.llm.documents import doc_id, repartition_small_corpus, text_or_empty

REPEAT_WINDOW = 3

# The commonest function words of each language.
STOP_WORDS = {
    "en": (
        "the",
        "of",
        "and",
        "to",
        "a",
        "in",
        "is",
        "that",
        "for",
        "it",
        "with",
        "as",
        "was",
        "be",
        "have",
    ),
    "de": (
        "der",
        "die",
        "und",
        "in",
        "den",
        "von",
        "zu",
        "das",
        "mit",
        "sich",
        "des",
        "auf",
        "für",
        "ist",
        "nicht",
    ),
    "es": (
        "de",
        "la",
        "que",
        "el",
        "en",
        "y",
        "a",
        "los",
        "del",
        "se",
        "las",
        "por",
        "un",
        "para",
        "con",
    ),
    "fr": (
        "de",
        "la",
        "le",
        "et",
        "les",
        "des",
        "en",
        "un",
        "du",
        "une",
        "que",
        "est",
        "pour",
        "qui",
        "dans",
    ),
}
ALL_STOP_WORDS = frozenset().union(*STOP_WORDS.values())

# Each ratio as its numerator and denominator among the counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


class Threshold(NamedTuple):
    """The range, ends included, in which a count or one of the ``RATIOS`` must lie."""

    measure: str
    low: float = float("-inf")
    high: float = float("inf")


THRESHOLDS = (
    Threshold("n_words", low=50),
    Threshold("mean_word_length", 3, 10),
    Threshold("symbols_per_word", high=0.1),
    Threshold("capital_share", high=0.3),
    Threshold("non_letter_share", high=0.3),
    Threshold("stop_word_share", low=0.02),
    Threshold("repeat_word_share", high=0.5),
    Threshold("dup_line_share", high=0.4),
    Threshold("bullet_line_share", high=0.9),
    Threshold("ellipsis_line_share", high=0.3),
)


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs more than once. Sorting puts equal windows side by side."""

    def window(start: Column) -> Column:
        members = [words[start + step] for step in range(REPEAT_WINDOW)]
        return struct(concat_ws(" ", *members).alias("words"), start.alias("at"))

    def n_covered(windows: Column) -> Column:
        def has_twin(one: Column, rank: Column) -> Column:
            return one["words"].isin(
                get(windows, rank - 1)["words"], get(windows, rank + 1)["words"]
            )

        places = transform(
            F.filter(windows, has_twin)["at"],
            lambda at: sequence(at, at + REPEAT_WINDOW - 1),
        )
        return size(array_distinct(flatten(places)))

    windows = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), window)
    return when(
        size(words) > REPEAT_WINDOW, let(sort_array(windows), n_covered)
    ).otherwise(0)


def _compute_text_counts(text: Column, stop_words: Iterable[str]) -> Column:
    def count(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(sorted(stop_words)))
            ),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(
                    lines, lambda line: ltrim(line).substr(1, 1).isin("-", "*", "•")
                )
            ),
            "n_ellipsis_lines": size(F.filter(lines, trails_off)),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    def trails_off(line: Column) -> Column:
        trimmed = rtrim(line, lit(" \t\r"))
        return trimmed.endswith("...") | trimmed.endswith("…")

    all_words = array_remove(split(text, r"\s+"), "")
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        all_words, lambda words: let(all_lines, lambda lines: count(words, lines))
    )


def _violates_threshold(counts: Column, rule: Threshold) -> Column:
    parts = [counts[name] for name in RATIOS.get(rule.measure, [rule.measure])]
    value = try_divide(*parts) if rule.measure in RATIOS else parts[0]
    return (value < rule.low) | (value > rule.high)


def evaluate_rules(
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Iterable[str] = ALL_STOP_WORDS,
) -> Column:
    """A struct of the ``counts`` of a row's ``text`` and of its ``failed_rules``, in the order of the thresholds.

    Stop words are matched as written. A ratio whose denominator is zero breaks no rule.
    """

    def judge(counts: Column) -> Column:
        rules = [Threshold(*rule) for rule in thresholds]
        failed = array(
            *(when(_violates_threshold(counts, rule), rule.measure) for rule in rules)
        ).cast("array<string>")
        return struct(
            counts.alias("counts"), array_compact(failed).alias("failed_rules")
        )

    return let(_compute_text_counts(text_or_empty(), stop_words), judge)


def assess_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Iterable[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Per row: ``doc_id``, all counts, ``failed_rules``, and ``kept`` if there are none.

    Every row is judged by its own whole text, so repeated rows and null ids make no difference. A null or empty
    text has all counts zero. Other columns are ignored, and an empty table gives no rows.
    """
    # Unpacked by a generator, the verdict is not computed again for each filter that a caller adds.
    judged = repartition_small_corpus(docs).select(
        doc_id(), inline(array(evaluate_rules(thresholds, stop_words)))
    )
    return judged.select(
        "doc_id", "counts.*", "failed_rules", (size("failed_rules") == 0).alias("kept")
    )


def filter_by_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Iterable[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """The rows that :func:`assess` keeps, with all their columns."""
    return docs.filter(
        size(evaluate_rules(thresholds, stop_words)["failed_rules"]) == 0
    )
