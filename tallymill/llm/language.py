"""Language identification using unigram models over a shared, public subword vocabulary.

Each language has its own distribution over pieces. A word's probability is the sum over all its segmentations,
computed with the forward algorithm, and a text's probability is the product over its words. Piece probabilities are
trained by expectation maximisation (EM) with the vocabulary fixed. An additional uniform background model represents
languages not seen in training and keeps scores low for texts in those languages.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    explode,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    split,
    struct,
    when,
    xxhash64,
)

from tallymill.execution import ScratchTable, get_parallelism
from tallymill.llm.batches import BATCH_BYTES, Words, iter_slices_by_size
from tallymill.llm.documents import doc_id, repartition_small_corpus
from tallymill.llm.lattice import Lattice, WindowedLattice, Vocabulary, iter_lattices
from tallymill.llm.piece_model import PieceModel
from tallymill.operators.ranking import top_k_per_group

UNDETERMINED = "und"

SAMPLE_DOCUMENTS = 1000
MAX_LANGUAGES = 512
EM_STEPS = 3
UNIFORM_SHARE = 0.01
MIN_SCORE = 0.65

LATTICE_CELLS = 1 << 20
TASKS_PER_LANGUAGE = 2


def _extract_letter_runs(words: pa.Array) -> Words:
    """Extract lowercase letter runs from each word, prefixing each with a space to match word-initial pieces."""
    runs = Words.between_spaces(
        pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", " ")
    )
    return runs._replace(distinct=pc.binary_replace_slice(runs.distinct, 0, 0, " "))


def _iter_lattices(
    words: pa.Array, vocabulary: Vocabulary, n_models: int
) -> Iterator[tuple[slice, Lattice | WindowedLattice]]:
    return iter_lattices(words, vocabulary, LATTICE_CELLS // max(n_models, 4))


@dataclass(frozen=True)
class LanguageModels:
    """Per-language unigram models.

    ``log_p`` has one row per ``vocabulary`` piece and one column per entry in the sorted ``languages`` list.
    """

    languages: list[str]
    vocabulary: Vocabulary
    log_p: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each text's log-likelihood (natural log) per language, with the uniform model in the last column."""
        log_p = np.pad(
            self.log_p, ((0, 0), (0, 1)), constant_values=-np.log(len(self.log_p))
        )
        # A word boundary is not a choice between pieces, so avoid disproportionately penalising the uniform model.
        log_p[self.vocabulary.gap, -1] = self.log_p[self.vocabulary.gap].mean()
        words = Words.between_spaces(texts)
        n_models = log_p.shape[1]
        runs = _extract_letter_runs(words.distinct)
        run_log_p = np.empty((n_models, len(runs.distinct)))
        for run_slice, lattice in _iter_lattices(
            runs.distinct, self.vocabulary, n_models
        ):
            run_log_p[:, run_slice] = lattice.word_log_probabilities(log_p).T
        return np.column_stack(
            [words.totals(runs.totals(values)) for values in run_log_p]
        )

    def prediction(self) -> Column:
        """Return a struct of ``lang_pred`` and its posterior probability ``score``, computed only from ``text``.

        Uses a uniform prior over models and breaks ties in favour of the first language. Returns ``und`` with score 0
        if the text is null or contains no letters, or if no languages were trained.
        """
        undetermined = struct(
            lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )

        @arrow_udf("lang_pred string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            max_bytes = BATCH_BYTES // (len(self.languages) // 32 + 1)
            log_p = np.concatenate(
                [
                    self.log_likelihoods(texts[rows])
                    for rows in iter_slices_by_size(texts, max_bytes)
                ]
            )
            likelihood_ratios = np.exp(log_p - log_p.max(axis=1, keepdims=True))
            score = likelihood_ratios[:, :-1].max(axis=1) / likelihood_ratios.sum(
                axis=1
            )
            labels = pa.array(self.languages).take(log_p[:, :-1].argmax(axis=1))
            return pa.StructArray.from_arrays(
                [labels, pa.array(score)], ["lang_pred", "score"]
            )

        return (
            when(_has_letter(), predict("text")).otherwise(undetermined)
            if self.languages
            else undetermined
        )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample(
    labelled_docs: DataFrame, sample_size: int, max_languages: int
) -> tuple[list[str], DataFrame]:
    """Return the languages and roughly ``sample_size`` distinct texts per language, selected by smallest hash."""
    valid_docs = labelled_docs.select("lang", "text").filter(
        isnotnull("lang") & _has_letter()
    )
    hashed_docs = valid_docs.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    counts = dict(
        hashed_docs.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(f"lang has more than max_languages = {max_languages} values")
    languages = sorted(counts)
    fractions = lit(
        [1.25 * sample_size / max(counts[language], 1) for language in languages]
    ).cast("array<double>")
    fraction = map_from_arrays(lit(languages).cast("array<string>"), fractions)[
        F.col("lang")
    ]
    candidates = hashed_docs.filter(F.col("draw") < fraction).distinct()
    return languages, top_k_per_group(
        candidates, ["lang"], ["draw"], sample_size
    ).select("lang", "text")


def _run_em_step(models: LanguageModels, word_counts: DataFrame) -> LanguageModels:
    """Run one EM step. Executors compute expected counts, and the driver collects one sum per language and piece."""

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                model_id = models.languages.index(lang.as_py())
                lang_batch = batch.filter(pc.equal(batch["lang"], lang))
                runs = _extract_letter_runs(lang_batch["word"])
                counts = np.zeros(models.vocabulary.size)
                weights = np.bincount(
                    runs.numbers,
                    np.repeat(lang_batch["count"].to_numpy(), np.diff(runs.offsets)),
                )
                for run_slice, lattice in _iter_lattices(
                    runs.distinct, models.vocabulary, 1
                ):
                    counts += lattice.expected_counts(
                        models.log_p[:, model_id], weights[run_slice]
                    )
                nonzero = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "model": np.full(len(nonzero), model_id),
                        "piece": nonzero,
                        "uses": counts[nonzero],
                    }
                )

    counts_df = word_counts.mapInArrow(
        count_pieces, "model bigint, piece bigint, uses double"
    )
    model_ids, piece_ids, totals = (
        col.to_numpy()
        for col in counts_df.groupBy("model", "piece").sum("uses").toArrow()
    )
    counts = np.zeros_like(models.log_p)
    counts[piece_ids, model_ids] = totals
    smoothed = (1 - UNIFORM_SHARE) * counts / np.maximum(
        counts.sum(axis=0), 1
    ) + UNIFORM_SHARE / len(counts)
    return LanguageModels(models.languages, models.vocabulary, np.log(smoothed))


def train(
    labelled_docs: DataFrame,
    model_path: str,
    sample_size: int = SAMPLE_DOCUMENTS,
    steps: int = EM_STEPS,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModels:
    """Train language models on ``text`` and ``lang`` using the SentencePiece vocabulary at ``model_path``.

    Samples up to ``sample_size`` full texts per language by hash. Texts are deduplicated, and rows with no label or
    no letters are skipped. All models (about 200 kB each) are sent to every task, so more than ``max_languages``
    distinct labels raises ``ValueError``.
    """
    pieces = PieceModel.load(model_path).normal_pieces()
    vocabulary = Vocabulary([piece for piece in pieces if piece == piece.lower()])
    languages, sample = _sample(labelled_docs, sample_size, max_languages)
    models = LanguageModels(
        languages,
        vocabulary,
        np.full((vocabulary.size, len(languages)), -np.log(vocabulary.size)),
    )
    if languages:
        n_tasks = min(
            get_parallelism(labelled_docs.sparkSession),
            TASKS_PER_LANGUAGE * len(languages),
        )
        tokens = sample.repartition(n_tasks).select(
            "lang", explode(split("text", r"\s+")).alias("word")
        )
        word_counts = ScratchTable(
            tokens.groupBy("lang", "word")
            .count()
            .repartition(n_tasks)
            .sortWithinPartitions("lang")
        )
        for _ in range(steps):
            models = _run_em_step(models, word_counts.rows)
        word_counts.release()
    return models


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return ``doc_id`` and the fields of :meth:`LanguageModels.prediction` for each row.

    Large inputs are not shuffled. Texts and words are never truncated, and rows are scored independently regardless
    of their IDs. Other columns are ignored, and empty input returns no rows.
    """
    texts = repartition_small_corpus(docs.select(doc_id(), "text"))
    return texts.select("doc_id", inline(array(models.prediction())))


def filter_by_language(
    docs: DataFrame,
    models: LanguageModels,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` (any by default) with a score of at least ``min_score``.

    All columns are preserved. If no languages were trained and ``languages`` is None, only texts without letters are
    dropped.
    """
    if languages is None and not models.languages:
        return docs.filter(_has_letter())
    predictions = docs.select(
        struct("*").alias("row"), inline(array(models.prediction()))
    )
    is_allowed = (
        F.col("lang_pred") != UNDETERMINED
        if languages is None
        else F.col("lang_pred").isin(list(languages))
    )
    return predictions.filter(is_allowed & (F.col("score") >= min_score)).select(
        "row.*"
    )
