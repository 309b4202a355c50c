"""Text scoring with a class-based bigram model (Brown et al. 1992): P(w | v) = P(class w | class v) P(w | class w).

Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end token appended to each text.

All counts are computed over the full training corpus. Exchange clustering assigns classes to *units*: the end token,
single words, and suffix buckets that cover all other words. Every word therefore has a class, even if it is out of
vocabulary. Clustering runs in two phases. The first learns initial classes from a fixed-size matrix in which only the
most frequent words are separate units. The second splits the many mid-frequency words out of their suffix buckets and
reassigns them in parallel on the executors (Uszkoreit and Brants 2008).

Emission probabilities use per-word counts. The counts and classes of a bounded number of common words are broadcast.
Those of the remaining *rare* words are looked up with a join, so any number of words can be assigned a class
individually. The join is salted against skew, because a word that is rare in training may be frequent during scoring.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    inline,
    isnotnull,
    lit,
    log10,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from tallymill.execution import (
    ScratchTable,
    coalesce_for_summary,
    materialize,
    repartition_by_keys,
)
from tallymill.llm.batches import (
    Words,
    to_list_array,
    split_batches_by_size,
    texts_to_buffers,
    segment_sums,
)
from tallymill.llm.documents import doc_id, repartition_small_corpus
from tallymill.llm.exchange import count_class_bigrams, run_exchange_clustering, move
from tallymill.operators.joins import salted_join

N_CLASSES = 64
INITIAL_WORDS = 1536
MIN_SINGLE_COUNT = 20
SUFFIX_BUCKETS = 509
SWEEPS = 6
SHARES = 1024
SMOOTHING = 0.5

COMMON_WORDS = 1 << 18
SUFFIX_BYTES = 3
END = 0

CELLS_PER_BATCH = 1 << 18
RARE_TOKENS_SCHEMA = "rare array<struct<word: string, place: bigint, context: bigint>>"


@dataclass(frozen=True)
class Lexicon:
    """A vocabulary that maps words to clustering units.

    ``common`` holds the most frequent words and their counts, by descending count. The first ``n_single`` words each
    have their own unit.
    """

    common: Broadcast
    n_single: int
    n_groups: int

    @property
    def n_units(self) -> int:
        """The number of units, indexed in this order: the end token, single words, suffix buckets."""
        return 1 + self.n_single + self.n_groups

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's frequency rank and unit id. A rare word's rank is the number of common words."""
        vocab = self.common.value[0]
        ranks = (
            pc.index_in(words, vocab.cast(words.type)).fill_null(len(vocab)).to_numpy()
        )
        (data, offsets), suffix = texts_to_buffers(words), np.zeros(
            len(words), np.int64
        )
        for i in range(SUFFIX_BYTES, 0, -1):
            suffix = suffix << 8 | data[np.maximum(offsets[1:] - i, offsets[:-1])]
        return ranks, 1 + np.where(
            ranks < self.n_single, ranks, self.n_single + suffix % self.n_groups
        )

    def bigrams(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the previous and current unit ids of every token, for each batch of texts."""
        return (
            _get_bigram_labels(words, self.look_up(words.distinct)[1])
            for words in map(_words, split_batches_by_size(batches))
        )


@dataclass(frozen=True)
class ClassModel:
    """A trained model: the ``rare`` word table, unit classes, class bigram counts and word type counts per class.

    ``rare`` has the columns ``word``, count ``n`` and ``target`` class. A null ``target`` means that the word inherits
    the class of its suffix bucket.
    """

    lexicon: Lexicon
    rare: DataFrame
    classes: np.ndarray
    transitions: np.ndarray
    class_types: np.ndarray

    @property
    def n_tokens(self) -> int:
        """The number of training tokens, including end tokens."""
        return int(self.transitions.sum())


def _words(batch: pa.RecordBatch) -> Words:
    return Words.between_spaces(pc.ascii_lower(batch["text"]))


def _get_bigram_labels(
    words: Words, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous and current labels of every token, including end tokens. ``END`` precedes each text."""
    sequence = np.insert(labels[words.numbers], words.offsets, END)
    return sequence[:-1], sequence[1:]


def _extract_rare_tokens(
    words: Words, is_rare: np.ndarray, classes: np.ndarray, n_classes: int
) -> pa.ListArray:
    """Return each text's rare tokens as structs of ``word``, position (``place``) and packed ``context``.

    ``is_rare`` and ``classes`` have one entry per distinct word.
    """
    prev, curr = _get_bigram_labels(
        words, np.arange(1, len(classes) + 1, dtype=np.int32)
    )
    positions = np.flatnonzero(np.append(False, is_rare)[curr])
    prev, curr, next_, labels = (
        prev[positions],
        curr[positions],
        curr[positions + 1],
        np.append(END, classes),
    )
    contexts = (
        (labels[prev] * n_classes + labels[curr]) * n_classes + labels[next_]
    ) * 2 + (curr == next_)
    tokens = pa.StructArray.from_arrays(
        [words.distinct.take(curr - 1), positions, contexts],
        ["word", "place", "context"],
    )
    return to_list_array(
        tokens,
        np.searchsorted(positions, words.offsets + np.arange(len(words.offsets))),
    )


def _unpack_contexts(contexts: np.ndarray, n_classes: int) -> tuple[np.ndarray, ...]:
    """Unpack contexts into the previous, current and next class, plus a flag that is 1 if the same word follows."""
    return np.unravel_index(contexts, (n_classes, n_classes, n_classes, 2))


def _collect_reassigned_tokens() -> Column:
    """Build an aggregate that collects a text's rare tokens with a non-null ``target``, sorted by position."""
    token = when(isnotnull("target"), struct("place", "context", "target"))
    return sort_array(collect_list(token)).alias("moved")


def _find_changed_bigrams(
    tokens: pa.ListArray, n_classes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and the old and new class matrix cells of each bigram containing a reassigned token.

    ``tokens`` is the output of :func:`_collect_reassigned_tokens`.
    """
    positions, contexts, targets = (
        column.to_numpy() for column in tokens.flatten().flatten()
    )
    text_ids, (prev, curr, next_, _) = pc.list_parent_indices(
        tokens
    ).to_numpy(), _unpack_contexts(contexts, n_classes)
    # If both tokens of a bigram were reassigned, count it only once, at the second token.
    prev_reassigned = (np.diff(positions, prepend=0) == 1) & (
        np.diff(text_ids, prepend=-1) == 0
    )
    new_prev = np.where(prev_reassigned, np.roll(targets, 1), prev)
    is_run_end = ~np.roll(prev_reassigned, -1)
    old_cells = np.append(
        prev * n_classes + curr, (curr * n_classes + next_)[is_run_end]
    )
    new_cells = np.append(
        new_prev * n_classes + targets, (targets * n_classes + next_)[is_run_end]
    )
    return np.append(text_ids, text_ids[is_run_end]), old_cells, new_cells


def _count_words(texts_df: DataFrame, common_words: int) -> tuple[pa.Table, DataFrame]:
    """Return word counts (``word``, ``n``) split into common words (sorted, at most ``common_words``) and the rest."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in map(_words, split_batches_by_size(batches)):
            yield pa.record_batch(
                {"word": words.distinct, "n": np.bincount(words.numbers)}
            )

    counts_df = materialize(
        texts_df.mapInArrow(count, "word string, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    # A corpus of N tokens has fewer than sqrt(2 N) distinct word counts, and only the highest ones are needed here.
    histogram = (
        counts_df.groupBy("n")
        .count()
        .orderBy(desc("n"))
        .limit(common_words + 1)
        .toArrow()
    )
    exceeds_limit = np.cumsum(histogram["count"].to_numpy()) > common_words
    is_rare = col("n") <= int(histogram["n"].to_numpy()[exceeds_limit].max(initial=0))
    return counts_df.filter(~is_rare).toArrow().sort_by(
        [("n", "descending"), ("word", "ascending")]
    ), counts_df.filter(is_rare)


def _count_cells_per_partition(
    df: DataFrame, n_cells: int, get_cells: Callable[..., Iterator[np.ndarray]]
) -> DataFrame:
    """Count how often ``get_cells`` yields each ``cell`` index for the batches of each partition."""

    def flush(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start in range(0, n_cells, CELLS_PER_BATCH):
            cells = start + np.flatnonzero(counts[start : start + CELLS_PER_BATCH])
            yield pa.record_batch({"cell": cells, "n": counts[cells].astype(np.int64)})
            counts[cells] = 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Use 32-bit counters to halve memory usage, and flush them before they can overflow.
        counts = np.zeros(n_cells, np.uint32)
        n_buffered = 0
        for cells in get_cells(batches):
            if (n_buffered := n_buffered + len(cells)) > np.iinfo(counts.dtype).max:
                yield from flush(counts)
                n_buffered = len(cells)
            np.add.at(counts, cells, np.uint32(1))
        yield from flush(counts)

    return coalesce_for_summary(df).mapInArrow(count, "cell bigint, n bigint")


def _sum_cell_counts(
    df: DataFrame, n_cells: int, get_cells: Callable[..., Iterator[np.ndarray]]
) -> np.ndarray:
    cells, sums = (
        _count_cells_per_partition(df, n_cells, get_cells)
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    return np.bincount(cells.to_numpy(), sums.to_numpy(), n_cells).astype(
        float, copy=False
    )


def _count_bigrams(
    texts_df: DataFrame, lexicon: Lexicon, labels: np.ndarray, n_labels: int
) -> np.ndarray:
    """Return the bigram count matrix, indexed by unit label."""

    def get_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            labels[prev] * n_labels + labels[curr]
            for prev, curr in lexicon.bigrams(batches)
        )

    return _sum_cell_counts(texts_df, n_labels**2, get_cells).reshape(
        n_labels, n_labels
    )


def _reassign_single_words(
    texts_df: DataFrame,
    lexicon: Lexicon,
    classes: np.ndarray,
    transitions: np.ndarray,
    first: int,
) -> np.ndarray:
    """Run one exchange step for each single word starting at unit ``first``, and return the updated classes.

    Context counts are sharded by word, and each word is reassigned in the task that processes its shard.
    """
    n_classes = len(transitions)
    end = 1 + lexicon.n_single
    width = 2 * n_classes + 1

    def get_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for left, right in lexicon.bigrams(batches):
            left_mask = (first <= left) & (left < end)
            right_mask = (first <= right) & (right < end) & (left != right)
            yield left[left_mask] * width + np.where(
                left[left_mask] == right[left_mask],
                width - 1,
                classes[right[left_mask]],
            )
            yield right[right_mask] * width + n_classes + classes[left[right_mask]]

    def reassign_shard(shard: pa.Table) -> pa.Table:
        units, row = np.unique(shard["cell"].to_numpy() // width, return_inverse=True)
        contexts = np.zeros((len(units), width))
        local_transitions = transitions.copy()
        contexts[row, shard["cell"].to_numpy() % width] = shard["n"].to_numpy()
        next_counts, prev_counts, self_loops = np.hsplit(
            contexts, [n_classes, 2 * n_classes]
        )
        targets = [
            move(local_transitions, *args)
            for args in zip(classes[units], next_counts, prev_counts, self_loops[:, 0])
        ]
        return pa.table({"unit": units, "target": targets})

    counts_df = (
        _count_cells_per_partition(texts_df, end * width, get_cells)
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
    )
    sharded_df = repartition_by_keys(
        counts_df.withColumn("share", expr(f"cell div {width} % {SHARES}")), "share"
    )
    units, targets = (
        sharded_df.groupBy("share")
        .applyInArrow(reassign_shard, "unit bigint, target bigint")
        .toArrow()
    )
    new_classes = classes.copy()
    new_classes[units.to_numpy()] = targets.to_numpy()
    return new_classes


def _reassign_rare_words(
    texts_df: DataFrame,
    lexicon: Lexicon,
    classes: np.ndarray,
    transitions: np.ndarray,
    candidates_df: DataFrame,
) -> tuple[DataFrame, np.ndarray]:
    """Return the ``target`` class of each rare ``word`` in ``candidates_df`` and the updated class bigram counts."""
    n_classes = len(transitions)

    def find_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in map(_words, split_batches_by_size(batches)):
            ranks, units = lexicon.look_up(words.distinct)
            is_rare = ranks == len(lexicon.common.value[0])
            yield pa.record_batch(
                {
                    "rare": _extract_rare_tokens(
                        words, is_rare, classes[units], n_classes
                    )
                }
            )

    def find_best_class(contexts: pa.ListScalar) -> int:
        prev, curr, next_, self_loops = _unpack_contexts(
            contexts.values.to_numpy(), n_classes
        )
        neighbour_counts = np.array(
            [np.bincount(side, minlength=n_classes) for side in (next_, prev)], float
        )
        neighbour_counts[:, curr[0]] -= self_loops.sum()
        return move(transitions.copy(), curr[0], *neighbour_counts, self_loops.sum())

    def reassign_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            targets = pa.array(map(find_best_class, batch["contexts"]), pa.int64())
            yield pa.record_batch({"word": batch["word"], "target": targets})

    def get_changed_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            _, old_cells, new_cells = _find_changed_bigrams(batch["moved"], n_classes)
            yield np.append(old_cells, transitions.size + new_cells)

    scratch = ScratchTable(
        texts_df.mapInArrow(find_tokens, RARE_TOKENS_SCHEMA).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    tokens_df = scratch.rows.select("row", inline("rare"))
    by_word = repartition_by_keys(
        tokens_df.join(candidates_df, "word", "left_semi"), "word"
    ).groupBy("word")
    contexts_df = by_word.agg(collect_list("context").alias("contexts"))
    targets_df = materialize(
        contexts_df.mapInArrow(reassign_words, "word string, target bigint")
    )
    reassigned_df = (
        tokens_df.join(targets_df, "word")
        .groupBy("row")
        .agg(_collect_reassigned_tokens())
    )
    removed, added = _sum_cell_counts(
        reassigned_df, 2 * transitions.size, get_changed_cells
    ).reshape(2, *transitions.shape)
    scratch.release()
    return targets_df, transitions - removed + added


def train(
    docs: DataFrame,
    n_classes: int = N_CLASSES,
    first_words: int = INITIAL_WORDS,
    min_single_count: int = MIN_SINGLE_COUNT,
    ending_groups: int = SUFFIX_BUCKETS,
    common_words: int = COMMON_WORDS,
) -> ClassModel:
    """Train a model on the full ``text`` of every row. Nulls are treated as empty, and duplicate rows are all counted.

    Words are ranked by descending count, then alphabetically. The top ``first_words`` determine the initial classes,
    using memory quadratic in ``first_words + ending_groups``. Any other word is assigned a class individually if it
    occurs at least ``min_single_count`` times. At most ``common_words`` words are broadcast.
    """
    if n_classes < 2 or ending_groups < 1:
        raise ValueError("there must be at least two classes and one group of endings")
    texts_df = repartition_small_corpus(docs.select("text"))
    common_table, rare_df = _count_words(texts_df, common_words)
    words = common_table["word"].combine_chunks()
    counts = common_table["n"].to_numpy()
    common_bc = docs.sparkSession.sparkContext.broadcast((words, counts))

    coarse_lexicon = Lexicon(common_bc, min(first_words, len(words)), ending_groups)
    bigrams = _count_bigrams(
        texts_df,
        coarse_lexicon,
        np.arange(coarse_lexicon.n_units),
        coarse_lexicon.n_units,
    )
    classes = run_exchange_clustering(bigrams, n_classes, SWEEPS)
    transitions = count_class_bigrams(bigrams, classes, n_classes)

    lexicon = replace(
        coarse_lexicon,
        n_single=max(coarse_lexicon.n_single, int(np.sum(counts >= min_single_count))),
    )
    if lexicon.n_single > coarse_lexicon.n_single:
        word_classes = classes[coarse_lexicon.look_up(words[: lexicon.n_single])[1]]
        initial_classes = np.concatenate(
            [classes[:1], word_classes, classes[-ending_groups:]]
        )
        classes = _reassign_single_words(
            texts_df, lexicon, initial_classes, transitions, 1 + coarse_lexicon.n_single
        )
        transitions = _count_bigrams(texts_df, lexicon, classes, n_classes)

    candidates_df = rare_df.filter(col("n") >= min_single_count).select("word")
    if candidates_df.isEmpty():
        rare_df = rare_df.withColumn("target", lit(None).cast("bigint"))
    else:
        targets_df, transitions = _reassign_rare_words(
            texts_df, lexicon, classes, transitions, materialize(candidates_df)
        )
        rare_df = materialize(rare_df.join(targets_df, "word", "left"))

    def get_classes(tokens: pa.Array) -> np.ndarray:
        return classes[lexicon.look_up(tokens)[1]]

    def get_rare_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            pc.coalesce(
                batch["target"], pa.array(get_classes(batch["word"]))
            ).to_numpy()
            for batch in batches
        )

    type_counts = _sum_cell_counts(rare_df, n_classes, get_rare_classes)
    type_counts += np.bincount(get_classes(words), minlength=n_classes)
    type_counts[END] = transitions.any()
    return ClassModel(lexicon, rare_df, classes, transitions, type_counts)


def score(
    docs: DataFrame, model: ClassModel, smoothing: float = SMOOTHING
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score``, ``score`` and ``perplexity`` for each row.

    ``score`` is the log10 probability of the whole text. ``smoothing`` is added to every transition and emission
    count, and each class reserves probability mass for one unknown word. ``unigram_score`` is the add-one unigram
    baseline, and ``n_known`` counts the tokens seen in training. A null or empty text consists of just the end token.
    Rows are scored independently, regardless of their ids, and scores are finite even if the training corpus was
    empty. Other columns are ignored, and empty input produces no rows.
    """
    counts = model.transitions
    classes = model.classes
    n_classes = len(model.transitions)
    class_counts = counts.sum(axis=0)
    # Precompute the log probability of each class bigram, except for the word-dependent emission numerator.
    log_probs = np.log10(
        (counts + smoothing) / (class_counts[:, None] + smoothing * n_classes)
    )
    log_probs += np.log10(
        smoothing / (class_counts + smoothing * (model.class_types + 1))
    )
    lexicon = model.lexicon
    common_bc = model.lexicon.common

    def score_common_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n = np.append(common_bc.value[1], [0, class_counts[END]])
        terms = {
            "known": (n > 0).astype(np.int64),
            "unigram": np.log10(1 + n),
            "model": np.log10(1 + n / smoothing),
        }
        for batch in split_batches_by_size(batches):
            words = _words(batch)
            ranks, units = lexicon.look_up(words.distinct)
            sums = {
                name: words.totals(values[ranks]) + values[-1]
                for name, values in terms.items()
            }
            offsets = words.offsets + np.arange(len(words.offsets))
            sums["model"] += segment_sums(
                log_probs[_get_bigram_labels(words, classes[units])], offsets
            )
            rare = _extract_rare_tokens(
                words, ranks == len(common_bc.value[0]), classes[units], n_classes
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    **sums,
                    "rare": rare,
                }
            )

    def rescore_reassigned(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_ids, old_cells, new_cells = _find_changed_bigrams(
                batch["moved"], n_classes
            )
            deltas = np.bincount(
                text_ids,
                log_probs.take(new_cells) - log_probs.take(old_cells),
                len(batch),
            )
            new_scores = pa.array(batch["rare_model"].to_numpy() + deltas)
            yield batch.select(["row", "rare_known", "rare_unigram"]).append_column(
                "rare_model", new_scores
            )

    schema = f"doc_id bigint, n_tokens bigint, known bigint, unigram double, model double, {RARE_TOKENS_SCHEMA}"
    partial_df = repartition_small_corpus(docs.select(doc_id(), "text")).mapInArrow(
        score_common_words, schema
    )
    partial_df = materialize(
        partial_df.withColumn("row", monotonically_increasing_id())
    )
    matched_df = salted_join(
        partial_df.select("row", inline("rare")), model.rare, "word"
    )
    rare_df = matched_df.groupBy("row").agg(
        F.count("*").alias("rare_known"),
        F.sum(log10(1 + col("n"))).alias("rare_unigram"),
        F.sum(log10(1 + col("n") / smoothing)).alias("rare_model"),
        _collect_reassigned_tokens(),
    )
    rare_df = rare_df.mapInArrow(
        rescore_reassigned,
        "row bigint, rare_known bigint, rare_unigram double, rare_model double",
    )
    totals = {
        name: col(name) + coalesce(f"rare_{name}", lit(0))
        for name in ("known", "unigram", "model")
    }
    log_denominator = float(np.log10(model.n_tokens + model.class_types.sum() + 1))
    return partial_df.join(rare_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        totals["known"].alias("n_known"),
        (totals["unigram"] - col("n_tokens") * log_denominator).alias("unigram_score"),
        totals["model"].alias("score"),
        F.pow(10, -totals["model"] / col("n_tokens")).alias("perplexity"),
    )
