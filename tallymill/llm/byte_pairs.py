"""Byte-level BPE encoding and decoding from a ranks file, producing the same token ids as ``tiktoken``.

A regex pre-tokenizes each text into pieces, and tokens never cross piece boundaries. The distinct pieces in a batch
are encoded together by the tree reduction in :mod:`tallymill.llm.merge_tree`, so a single piece of n bytes takes
about log n steps. Rows are processed independently, so no shuffle is required.

Pre-tokenization uses the ``regex`` package, whose Unicode tables are newer than those in the tokenizer libraries.
For compatibility, letters and digits that ``tokenizers`` does not yet recognize are split as unassigned characters.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymill.llm.batches import (
    Words,
    to_list_array,
    split_batches_by_size,
    texts_to_buffers,
    lengths_to_offsets,
    buffers_to_texts,
)
from tallymill.llm.documents import doc_id, repartition_small_corpus, text_or_empty
from tallymill.llm.merge_tree import Ragged, Vocabulary

# The split pattern that the public 50k vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

DECODE_BATCH_TOKENS = 1 << 17

_LETTERS_AND_DIGITS = r"[\p{L}\p{N}]+"
_UNASSIGNED = "\uffff"


def _find_unsupported_chars(pieces: pa.Array) -> str:
    """Return the characters in ``pieces`` that ``regex`` treats as letters or digits but ``tokenizers`` does not."""
    data = texts_to_buffers(pieces)[0]
    non_ascii_chars = "".join(set(data[data > 0x7F].tobytes().decode()))
    normalizer = tokenizers.normalizers.Replace(
        tokenizers.Regex(_LETTERS_AND_DIGITS), ""
    )
    return normalizer.normalize_str(
        "".join(regex.findall(_LETTERS_AND_DIGITS, non_ascii_chars))
    )


def _pretokenize(texts: pa.Array, pattern: str) -> Words:
    splitter = regex.compile(pattern)

    def split_texts(split_fn: Callable[[str], list[str]]) -> Words:
        pieces_per_text = (
            split_fn(text.as_py().decode(errors="replace")) for text in texts
        )
        piece_lists = pa.array(
            pieces_per_text, pa.large_list(pa.large_string()), size=len(texts)
        )
        return Words.of(piece_lists.values, piece_lists.offsets.to_numpy())

    def split_with_placeholders(text: str) -> list[str]:
        return [
            text[slice(*match.span())]
            for match in splitter.finditer(text.translate(placeholders))
        ]

    pieces = split_texts(splitter.findall)
    placeholders = dict.fromkeys(
        map(ord, _find_unsupported_chars(pieces.distinct)), _UNASSIGNED
    )
    return split_texts(split_with_placeholders) if placeholders else pieces


def _decode_ids(vocabulary: Vocabulary, id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    chunks = []
    for row_indices in np.split(
        np.arange(len(id_lists)),
        np.flatnonzero(np.diff(offsets[:-1] // DECODE_BATCH_TOKENS)) + 1,
    ):
        bounds = offsets[row_indices[0] : row_indices[-1] + 2]
        chunks.append(
            buffers_to_texts(
                *vocabulary.decode(
                    Ragged(ids[bounds[0] : bounds[-1]], bounds - bounds[0])
                )
            )
        )
    return pa.concat_arrays(chunks).cast(pa.binary())


def encode(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    decode_again: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, plus the ``decoded`` bytes if ``decode_again`` is set.

    Null or empty texts produce no tokens, and long texts are never truncated. There are no special tokens. Merges of
    equal rank are applied leftmost first. Invalid UTF-8 is replaced with U+FFFD. Null document ids and duplicate rows
    are preserved, extra columns are ignored, and empty input produces empty output.
    """
    if regex.compile(pattern).groups:
        raise ValueError("the split pattern must not have capturing groups")
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        Vocabulary.read(ranks_path)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            pieces = _pretokenize(batch["text"], pattern)
            ids = pieces.chained(
                to_list_array(*broadcast_vocab.value.encode(pieces.distinct))
            )
            decoded = (
                {"decoded": _decode_ids(broadcast_vocab.value, ids)}
                if decode_again
                else {}
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids} | decoded)

    texts_df = repartition_small_corpus(
        docs.select(doc_id(), text_or_empty().cast("binary").alias("text"))
    )
    return texts_df.mapInArrow(
        encode_batches,
        "doc_id bigint, ids array<int>" + ", decoded binary" * decode_again,
    )


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` bytes of each row's ``ids``. The bytes may end mid-character.

    A null list is treated as empty. A null or unknown token id within a list raises an error.
    """
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(
        Vocabulary.read(ranks_path)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": _decode_ids(broadcast_vocab.value, batch["ids"]),
                }
            )

    ids_df = encoded_df.select(doc_id(), col("ids").cast("array<int>"))
    return ids_df.mapInArrow(decode_batches, "doc_id bigint, decoded binary")
