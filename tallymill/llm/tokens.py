"""Tokenize text with a ``tokenizers`` file, storing the ids as little-endian uint32 values in a binary column."""

import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallymill.llm.batches import (
    BATCH_BYTES,
    Words,
    to_list_array,
    split_batches_by_size,
    texts_to_buffers,
    iter_slices_by_size,
)
from tallymill.llm.documents import doc_id, repartition_small_corpus, text_or_empty

ID_BYTES = 4
CALL_BYTES = 1 << 14
MEMO_BYTES = 16 << 20

_EMPTY_ID_LISTS = pa.array([], pa.list_(pa.uint32()))


def resolve_tokenizer_path(name: str) -> str:
    """Resolve a tokenizer file name against ``TOKENIZER_DIR``. Absolute paths are returned unchanged."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    encoding = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
    return to_list_array(
        np.array(encoding.ids, np.uint32),
        np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)),
    )


def _tokenize_by_word(
    tokenizer: Tokenizer, texts: pa.Array, memo: dict[str, pa.Array]
) -> pa.ListArray:
    """Tokenize texts, encoding only the words missing from ``memo``, an LRU cache of up to ``MEMO_BYTES`` of words."""
    words = Words.between_spaces(texts)
    cached_words = memo.get("words", words.distinct[:0])
    id_lists = memo.get("ids", _EMPTY_ID_LISTS)
    indices = pc.index_in(words.distinct, cached_words).fill_null(-1).to_numpy().copy()
    misses = words.distinct.filter(indices < 0)
    indices[indices < 0] = len(cached_words) + np.arange(len(misses))
    encoded = (
        _encode_words(tokenizer, misses[chunk].to_pylist())
        for chunk in iter_slices_by_size(misses, CALL_BYTES)
    )
    cached_words = pa.concat_arrays([cached_words, misses])
    id_lists = pa.concat_arrays([id_lists, *encoded])

    recency_order = np.concatenate(
        [indices, np.delete(np.arange(len(cached_words)), indices)]
    )
    recency_order = recency_order[
        np.cumsum(np.diff(texts_to_buffers(cached_words)[1])[recency_order])
        <= MEMO_BYTES
    ]
    memo.update(
        words=cached_words.take(recency_order), ids=id_lists.take(recency_order)
    )
    return words.chained(id_lists.take(indices))


def _tokenize_by_text(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    id_lists = (
        tokenizer.encode(text.as_py(), add_special_tokens=False).ids for text in texts
    )
    return pa.array(id_lists, _EMPTY_ID_LISTS.type, size=len(texts))


def tokenize(
    docs: DataFrame, tokenizer_path: str, eos_token_id: int, by_word: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full text, followed by ``eos_token_id``.

    Null text is treated as empty, and special token strings are encoded as ordinary text. Set ``by_word`` for a
    tokenizer that splits on whitespace and discards it: each worker then encodes only uncached words, which
    produces the same ids several times faster.
    """
    # Workers reuse their copy of a broadcast variable, so the cache inside it persists across tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (Tokenizer.from_file(tokenizer_path), {})
    )
    eos_bytes = eos_token_id.to_bytes(ID_BYTES, "little")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because each task has only one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, memo = broadcast_state.value
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in split_batches_by_size(batches, 2 * BATCH_BYTES):
            id_lists = (
                _tokenize_by_word(tokenizer, batch["text"], memo)
                if by_word
                else _tokenize_by_text(tokenizer, batch["text"])
            )
            ids = id_lists.values.to_numpy().astype("<u4", copy=False)
            rows = (
                ids[start:stop].tobytes() + eos_bytes
                for start, stop in pairwise(id_lists.offsets.to_pylist())
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": pa.array(rows, pa.binary(), size=len(batch)),
                }
            )

    return repartition_small_corpus(docs.select(doc_id(), text_or_empty())).mapInArrow(
        encode_batches, "doc_id bigint, ids binary"
    )
