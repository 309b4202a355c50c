"""Tests for language identification and the underlying segmentation lattice."""

import math
import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
import regex

from tallymill.llm import jobs, language
from tallymill.llm.lattice import Lattice, WindowedLattice, Vocabulary
from tallymill.llm.piece_model import PieceModel
from tests.support import assert_rows, collect_rows

PIECES = ["a", "b", "ab", "ba", "aba", "bb", "xb"]
WORDS = ["ababa", "b", "abxbba", "xx"]


def segmentations(word):
    if not word:
        yield []
    prefix_matches = [
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if word.startswith(piece)
    ]
    for piece_id, piece in prefix_matches + [(len(PIECES), "x")] * word.startswith("x"):
        yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


def test_forward_backward_sums_over_all_segmentations():
    vocabulary = Vocabulary(PIECES)
    probs = np.random.default_rng(0).uniform(0.01, 0.5, (vocabulary.size, 2))
    lattice = Lattice(WORDS, vocabulary)
    weights = np.array([1.0, 2, 3, 4])
    word_probs = []
    expected_counts = np.zeros(vocabulary.size)
    for word, weight in zip(WORDS, weights):
        paths = [[*path, vocabulary.gap] for path in segmentations(word)]
        word_probs.append(sum(probs[path].prod(axis=0) for path in paths))
        for path in paths:
            np.add.at(
                expected_counts,
                path,
                weight * probs[path, 0].prod() / word_probs[-1][0],
            )
    assert lattice.word_log_probabilities(np.log(probs)) == pytest.approx(
        np.log(word_probs)
    )
    assert lattice.expected_counts(np.log(probs[:, 0]), weights) == pytest.approx(
        expected_counts
    )


def test_long_word_does_not_underflow():
    fibonacci = [1, 1]
    while len(fibonacci) <= 2000:
        fibonacci.append(sum(fibonacci[-2:]))
    word_log_probs = Lattice(
        ["a" * 2000], Vocabulary(["a", "aa"])
    ).word_log_probabilities(np.array([[-9.0], [-18], [0], [0]]))
    assert word_log_probs[0, 0] == pytest.approx(math.log(fibonacci[2000]) - 9 * 2000)


@pytest.mark.parametrize("size", [1, 4, 7, 50, 500])
def test_windowed_lattice_matches_full_lattice(size):
    vocabulary = Vocabulary(PIECES)
    word = "".join(random.Random(size).choices("abx", [5, 5, 1], k=300))
    log_probs = np.log(
        np.random.default_rng(0).uniform(0.01, 0.5, (vocabulary.size, 2))
    )
    weights = np.array([3.0])
    full = Lattice([word], vocabulary)
    windowed = WindowedLattice(word, vocabulary, size)
    assert windowed.word_log_probabilities(log_probs) == pytest.approx(
        full.word_log_probabilities(log_probs)
    )
    assert windowed.expected_counts(log_probs[:, 0], weights) == pytest.approx(
        full.expected_counts(log_probs[:, 0], weights)
    )


class ReferenceUnigramModel:
    """Reference unigram model that processes one word at a time, using probabilities rather than log-probabilities.

    The last two probabilities belong to the unknown-character and end-of-word tokens.
    """

    def __init__(self, pieces):
        self.numbers = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        self.size = len(pieces) + 2
        self.edges = cache(self.edges)

    def edges(self, word):
        spans = [
            (start, end) for end in range(1, len(word) + 1) for start in range(end)
        ]
        candidates = [
            (start, end, self.numbers.get(word[start:end], -2)) for start, end in spans
        ]
        return [
            (start, end, piece_id)
            for start, end, piece_id in candidates
            if piece_id >= 0 or end == start + 1
        ]

    def forward(self, word, probs):
        alpha = [1.0] + [0.0] * len(word)
        for start, end, piece_id in self.edges(word):
            alpha[end] += alpha[start] * probs[piece_id]
        return alpha

    def learn(self, word_counts):
        probs = [1 / self.size] * self.size
        for _ in range(3):
            expected_counts = [0.0] * (self.size - 1) + [word_counts.total()]
            for word, count in word_counts.items():
                alpha = self.forward(word, probs)
                beta = [0.0] * len(word) + [1.0]
                for start, end, piece_id in reversed(self.edges(word)):
                    beta[start] += probs[piece_id] * beta[end]
                    expected_counts[piece_id] += (
                        count * alpha[start] * probs[piece_id] * beta[end] / alpha[-1]
                    )
            probs = (
                0.99 * np.array(expected_counts) / sum(expected_counts)
                + 0.01 / self.size
            ).tolist()
        return probs


def test_job_matches_reference_model(spark, small_dir, small_docs, piece_model):
    def count_words(text):
        return Counter(
            f" {word}" for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())
        )

    reference = ReferenceUnigramModel(
        [
            piece
            for piece in PieceModel.load(piece_model).normal_pieces()
            if piece == piece.lower()
        ]
    )
    is_held_out = {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id, _, _ in small_docs
    }
    train_examples = {
        (lang, text) for doc_id, text, lang in small_docs if not is_held_out[doc_id]
    }
    languages = sorted({lang for lang, _ in train_examples})
    expected = []
    models = [
        reference.learn(
            count_words(
                " ".join(text for lang, text in train_examples if lang == target_lang)
            )
        )
        for target_lang in languages
    ]
    models.append(
        [1 / reference.size] * (reference.size - 1)
        + [math.prod(probs[-1] for probs in models) ** (1 / len(models))]
    )
    for doc_id, text, _ in small_docs:
        word_counts = count_words(text).items()
        log_probs = np.array(
            [
                sum(
                    n * math.log(reference.forward(word, probs)[-1] * probs[-1])
                    for word, n in word_counts
                )
                for probs in models
            ]
        )
        prediction = languages[log_probs[:-1].argmax()], np.exp(
            log_probs[:-1].max() - np.logaddexp.reduce(log_probs)
        )
        expected.append(
            (
                doc_id,
                is_held_out[doc_id],
                *(prediction if word_counts else ("und", 0.0)),
            )
        )
    assert_rows(jobs.language_predictions(spark, small_dir), expected, tolerance=1e-6)


def test_train_raises_when_max_languages_is_exceeded(corpus, piece_model):
    with pytest.raises(ValueError, match="max_languages = 1"):
        language.train(
            corpus([(1, "one", "en"), (2, "eins", "de")]), piece_model, max_languages=1
        )


def test_held_out_accuracy(spark, small_dir, small_docs):
    true_labels = {doc_id: lang for doc_id, _, lang in small_docs}
    rows = collect_rows(jobs.language_predictions(spark, small_dir))
    is_correct = [
        true_labels[doc_id] == predicted_lang
        for doc_id, is_held_out, predicted_lang, _ in rows
        if is_held_out
    ]
    assert len(rows) == len(true_labels) and all(0 <= row[3] <= 1 for row in rows)
    assert len(is_correct) > 30 and np.mean(is_correct) >= 0.95
    assert (
        np.mean(
            [
                score >= language.MIN_SCORE
                for _, is_held_out, _, score in rows
                if is_held_out
            ]
        )
        >= 0.95
    )


def test_unseen_language_scores_low(corpus, piece_model):
    models = language.train(
        corpus([(1, "the weather is fine", "en")]), piece_model, steps=1
    )
    predictions_df = language.identify_languages(
        corpus([(1, "fine weather"), (2, "погода сегодня хорошая")]), models
    )
    assert_rows(predictions_df, [(1, "en", 1.0), (2, "en", 0.0)], tolerance=1e-3)


def test_handles_edge_case_rows(corpus, piece_model):
    english = "the weather is fine and the house is old"
    german = "das Wetter ist schön und das Haus ist alt"
    train_rows = [
        (1, english, "en"),
        (1, english, "en"),
        (None, german, "de"),
        (3, None, "fr"),
        (4, "bonjour", None),
    ]
    models = language.train(
        corpus([*train_rows, (5, german, "gsw"), (6, "123", "xx")]),
        piece_model,
        steps=1,
    )
    assert models.languages == ["de", "en", "gsw"]
    docs_df = corpus(
        [
            (1, "THE HOUSE!", "de"),
            (None, "das Haus " * 50_000),
            (2, None),
            (2, None),
            (3, ""),
            (4, "1 ?"),
        ]
    )
    expected = [
        (1, "en", 1.0),
        (None, "de", 0.5),
        *((doc_id, "und", 0.0) for doc_id in (2, 2, 3, 4)),
    ]
    predictions = [
        (doc_id, lang.replace("gsw", "de"), score)
        for doc_id, lang, score in collect_rows(
            language.identify_languages(docs_df, models)
        )
    ]
    assert_rows(predictions, expected, tolerance=1e-4)
    assert_rows(
        language.filter_by_language(docs_df, models), docs_df.filter("doc_id = 1")
    )
    assert_rows(
        language.filter_by_language(docs_df, models, ["de", "gsw"], 0.4).select(
            "doc_id"
        ),
        [(None,)],
    )


def test_empty_training_set(corpus, piece_model):
    models = language.train(corpus([]), piece_model)
    docs_df = corpus([(1, "text"), (2, "42")])
    assert collect_rows(language.identify_languages(corpus([]), models)) == []
    assert_rows(
        language.identify_languages(docs_df, models), [(1, "und", 0.0), (2, "und", 0.0)]
    )
    assert_rows(language.filter_by_language(docs_df, models).select("doc_id"), [(1,)])
