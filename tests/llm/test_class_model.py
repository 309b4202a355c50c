"""Tests for the class-based language model."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from tallymill.llm import class_model, jobs
from tallymill.llm.exchange import count_class_bigrams, run_exchange_clustering
from tests.support import assert_rows, get_physical_plan, collect_rows


def log_likelihood(bigrams, classes, n_classes):
    class_bigrams = count_class_bigrams(bigrams, classes, n_classes)
    return sum(n * math.log(n) for n in class_bigrams.ravel() if n) - 2 * sum(
        n * math.log(n) for n in class_bigrams.sum(axis=0) if n
    )


def count_bigrams(token_ids):
    bigrams = np.zeros((max(token_ids) + 1,) * 2)
    np.add.at(bigrams, (token_ids, np.roll(token_ids, -1)), 1)
    return bigrams


def test_exchange_clustering_recovers_true_classes():
    rng = random.Random(0)
    true_classes = [(1, 2, 3), (4, 5, 6, 7), (8, 9)]
    classes = run_exchange_clustering(
        count_bigrams(
            [rng.choice(group) for _ in range(400) for group in [(0,), *true_classes]]
        ),
        4,
        10,
    )
    assert {tuple(np.flatnonzero(classes == class_id)) for class_id in range(4)} == {
        (0,),
        *true_classes,
    }


def test_exchange_clustering_converges_to_local_optimum():
    bigrams = count_bigrams(random.Random(1).choices(range(14), range(1, 15), k=500))
    classes = run_exchange_clustering(bigrams, 5, 50)
    candidates = [
        np.where(np.arange(14) == unit, target_class, classes)
        for unit in range(1, 14)
        for target_class in range(1, 5)
    ]
    assert (
        max(log_likelihood(bigrams, candidate, 5) for candidate in candidates)
        <= log_likelihood(bigrams, classes, 5) + 1e-9
    )


def reference_scores(model, train_rows, rows):
    """Compute expected scores for ``rows`` from raw training counts, using only the model's word-to-class mapping."""
    word_to_index = dict(
        zip(model.lexicon.common.value[0].to_pylist(), range(model.lexicon.n_single))
    )
    class_overrides = dict(
        collect_rows(model.rare.filter("target IS NOT NULL").select("word", "target"))
    )

    def tokenize(text):
        return [word.decode() for word in (text or "").encode().lower().split()] + [""]

    def get_class(word):
        suffix = int.from_bytes(word.encode().rjust(3, word.encode()[:1] or b" ")[-3:])
        unit = (
            1
            + word_to_index.get(
                word, len(word_to_index) + suffix % model.lexicon.n_groups
            )
            if word
            else 0
        )
        return class_overrides.get(word, model.classes[unit])

    train_tokens = [token for _, text in train_rows for token in tokenize(text)]
    word_counts = Counter(train_tokens)
    class_counts = Counter(map(get_class, train_tokens))
    class_vocab_sizes = Counter(map(get_class, word_counts))
    class_bigrams = Counter(pairwise(map(get_class, ["", *train_tokens])))

    def log_probability(prev_word, word):
        prev_class = get_class(prev_word)
        word_class = get_class(word)
        transition_prob = (class_bigrams[prev_class, word_class] + 0.5) / (
            class_counts[prev_class] + 0.5 * len(model.transitions)
        )
        return math.log10(
            transition_prob
            * (word_counts[word] + 0.5)
            / (class_counts[word_class] + 0.5 * (class_vocab_sizes[word_class] + 1))
        )

    def score_document(doc_id, words):
        unigram_score = sum(
            math.log10(
                (word_counts[word] + 1) / (len(train_tokens) + len(word_counts) + 1)
            )
            for word in words
        )
        score = sum(map(log_probability, ["", *words], words))
        return (
            doc_id,
            len(words),
            sum(word in word_counts for word in words),
            unigram_score,
            score,
            10 ** (-score / len(words)),
        )

    assert {
        class_pair: n for class_pair, n in np.ndenumerate(model.transitions) if n
    } == class_bigrams
    return (
        word_to_index,
        class_overrides,
        word_counts,
        [score_document(doc_id, tokenize(text)) for doc_id, text in rows],
    )


def test_scores_match_reference_on_edge_case_rows(corpus, prose):
    train_rows = [
        (1, "The cat sat"),
        (1, "The cat sat"),
        (None, "the É é"),
        (2, None),
        (3, ""),
        (4, prose(30_000)),
    ]
    rows = [*train_rows, (5, "unseen words the\vcat"), (None, None)]
    model = class_model.train(
        corpus(train_rows), 4, first_words=3, ending_groups=5, common_words=40
    )
    word_to_index, class_overrides, word_counts, expected = reference_scores(
        model, train_rows, rows
    )
    assert (
        word_to_index
        and class_overrides
        and {*word_to_index, *class_overrides}
        == {word for word, n in word_counts.items() if n >= 20}
    )
    assert_rows(class_model.score(corpus(rows), model), expected)


def test_job_matches_reference_scores(spark, small_dir, small_docs, monkeypatch):
    models, original_train = [], class_model.train
    monkeypatch.setattr(
        class_model,
        "train",
        lambda docs_df: models.append(original_train(docs_df)) or models[0],
    )
    result_df = jobs.class_model_scores(spark, small_dir)
    rows = [row[:2] for row in small_docs]
    is_held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id, _ in rows}
    *_, word_counts, scores = reference_scores(
        models[0], [row for row in rows if not is_held_out[row[0]]], rows
    )
    assert_rows(
        result_df,
        [
            (row[0], is_held_out[row[0]], *row[1:3], word_counts.total(), *row[3:])
            for row in scores
        ],
    )


def test_salts_words_skewed_only_in_scoring_data(corpus):
    model = class_model.train(corpus([(1, "the the the seldom")]), 2, common_words=1)
    scored_df = class_model.score(
        corpus((doc_id, "seldom seldom unseen") for doc_id in range(200)), model
    )
    # Training has five tokens, three of them distinct; "seldom" and the end-of-text token each occur once.
    unigram_score = 3 * math.log10(2 / 9) + math.log10(1 / 9)
    assert_rows(
        scored_df.select("doc_id", "n_known", "unigram_score"),
        [(doc_id, 3, unigram_score) for doc_id in range(200)],
    )
    assert "_salt" in get_physical_plan(scored_df)


def test_perplexity_depends_on_word_order(corpus):
    rng = random.Random(2)
    word_classes = ["the a", "red old big", "cat dog fox", "ran sat"]
    texts = [
        " ".join(rng.choice(words.split()) for words in word_classes)
        for _ in range(300)
    ]
    model = class_model.train(corpus(enumerate(texts)), n_classes=5)
    scored_df = class_model.score(
        corpus([(1, "the red fox sat"), (2, "sat fox red the")]), model
    )
    perplexity_by_doc = dict(collect_rows(scored_df.select("doc_id", "perplexity")))
    assert perplexity_by_doc[1] < 2.5 and perplexity_by_doc[2] > 100


def test_rare_words_are_reassigned_from_suffix_group_to_correct_class(corpus):
    rng = random.Random(3)
    word_classes = [("the", "a", "one"), ("cat", "dog", "fox"), ("ran", "sat", "hid")]
    texts = [
        " ".join(rng.choices(words, [30, 1, 1])[0] for words in word_classes)
        for _ in range(2000)
    ]
    model = class_model.train(
        corpus(enumerate(texts)), 4, first_words=3, ending_groups=1
    )
    assigned_classes = [
        set(model.classes[model.lexicon.look_up(pa.array(words))[1]])
        for words in word_classes
    ]
    assert sorted(map(sorted, assigned_classes)) == [[1], [2], [3]] and set(
        model.transitions.ravel()
    ) == {0, 2000}


def test_non_broadcast_words_are_assigned_to_correct_class(corpus):
    rng = random.Random(3)
    word_classes = [("the", "a", "one"), ("cat", "dog", "fox"), ("ran", "sat", "hid")]
    texts = [
        " ".join(rng.choices(words, [30, 1, 1])[0] for words in word_classes)
        for _ in range(2000)
    ]
    model = class_model.train(
        corpus(enumerate(texts)), 4, first_words=3, ending_groups=1, common_words=3
    )
    assert model.class_types.tolist() == [1, 3, 3, 3] and set(
        model.transitions.ravel()
    ) == {0, 2000}


def test_outperforms_unigram_baseline_on_held_out_data(spark, shared_dir):
    held_out_df = jobs.class_model_scores(spark, shared_dir).filter("held_out")
    assert held_out_df.selectExpr("sum(score) > sum(base_score)").first()[0]


def test_job_matches_reference_sql(spark, small_dir, small_docs):
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "held_out": zlib.crc32(b"%d" % doc_id) % 7 == 2,
        }
        for doc_id, text, _ in small_docs
    ]
    with duckdb.connect() as connection:
        connection.register("documents", pa.Table.from_pylist(rows))
        expected = connection.sql(
            Path(jobs.__file__).with_name("unigram_scores.sql").read_text()
        ).fetchall()
    assert_rows(
        jobs.class_model_scores(spark, small_dir).drop("score", "perplexity"), expected
    )


def test_empty_input(corpus):
    model = class_model.train(corpus([]), n_classes=10)
    assert collect_rows(class_model.score(corpus([]), model)) == []
    assert_rows(
        class_model.score(corpus([(1, "a b")]), model), [(1, 3, 0, 0.0, -3.0, 10.0)]
    )
