"""SentencePiece encoding (via suffix-array matching) and decoding.

Each task splits its batch into words, builds a ``lattice`` over the distinct words and finds their segmentation by
relaxation, maximising the total score for unigram models and following ``merge_order`` for BPE models. Token IDs
match the SentencePiece library, which is only used to load the model and normalise text. The model is serialised
with the task closure, and tokenisation needs no shuffle.
"""

import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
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
from tallymill.llm.documents import doc_id, repartition_small_corpus
from tallymill.llm.lattice import Lattice, Vocabulary, iter_lattices
from tallymill.llm.merge_order import MergeOrder
from tallymill.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)

LATTICE_BYTES = 1 << 18
DECODE_BATCH_TOKENS = 1 << 18
NO_ID = -1

# SentencePiece's surface form for the unknown piece, and its penalty relative to the lowest piece score.
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10


class _Encoder:
    def __init__(self, model: PieceModel):
        ids = model.normal_pieces()
        scores = {
            piece: float(model.scores[piece_id]) for piece, piece_id in ids.items()
        }
        self._merges = MergeOrder(scores) if model.algorithm == BPE else None
        pieces = self._merges.pieces if self._merges else list(ids)
        self._vocabulary = (
            self._merges.vocabulary if self._merges else Vocabulary(pieces)
        )
        self._ids = np.array(
            [*map(ids.get, pieces), np.argmax(model.kinds == UNKNOWN), NO_ID], np.int32
        )
        self._scores = np.array(
            [*map(scores.get, pieces), min(scores.values()) - UNKNOWN_PENALTY, 0]
        )
        self._byte_ids = np.array(
            sorted(np.flatnonzero(model.kinds == BYTE), key=model.pieces.__getitem__),
            np.int32,
        )
        self._spans_words = any(" " in piece.lstrip(" ") for piece in ids)

    def _words(self, texts: pa.Array) -> Words:
        """Split texts before each run of spaces, unless the model has pieces that cross word boundaries."""
        data, offsets = texts_to_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._spans_words:
            is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return Words.of(
            buffers_to_texts(data, word_offsets), np.searchsorted(word_offsets, offsets)
        )

    def _ids_per_word(
        self, pieces: np.ndarray, unknown_characters: np.ndarray
    ) -> pa.ListArray:
        ids = self._ids[pieces]
        unknown_indices = np.flatnonzero(pieces == self._vocabulary.unknown)
        if len(self._byte_ids):
            utf8 = np.frombuffer(
                unknown_characters.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            is_lead = (utf8 & 0xC0) != 0x80
            ids[unknown_indices] = self._byte_ids[utf8[is_lead]]
            ids = np.insert(
                ids,
                unknown_indices[np.cumsum(is_lead)[~is_lead] - 1] + 1,
                self._byte_ids[utf8[~is_lead]],
            )
        else:
            ids = np.delete(ids, unknown_indices[1:][np.diff(unknown_indices) == 1])
        separators = np.flatnonzero(ids == NO_ID)
        return to_list_array(
            np.delete(ids, separators),
            np.append(0, separators - np.arange(len(separators))),
        )

    def __call__(self, normalised: pa.Array, memo: np.ndarray) -> pa.ListArray:
        words = self._words(normalised)
        empty = pa.array([], pa.list_(pa.int32()))
        relax_unigram = partial(Lattice.best_pieces, scores=self._scores)
        relax = (
            partial(self._merges.stable_pieces, memo=memo)
            if self._merges
            else relax_unigram
        )
        paths = (
            lattice.spell(relax)
            for _, lattice in iter_lattices(
                words.distinct, self._vocabulary, LATTICE_BYTES
            )
        )
        return words.chained(
            pa.concat_arrays([empty, *starmap(self._ids_per_word, paths)])
        )


class _Decoder:
    def __init__(self, model: PieceModel):
        def piece_to_bytes(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes.fromhex(piece[3:5])
            return {NORMAL: piece, UNKNOWN: UNKNOWN_TEXT, CONTROL: ""}[kind].encode()

        self._spellings = pa.array(
            map(piece_to_bytes, model.pieces, model.kinds), pa.large_binary()
        )
        self._unknown = int(np.argmax(model.kinds == UNKNOWN))
        self._has_prefix = (
            (model.kinds == NORMAL)
            & np.char.startswith(model.pieces, " ")
            & model.dummy_prefix
        )

    def _decode(self, id_lists: pa.ListArray) -> Iterator[str]:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown)
        data, token_offsets = texts_to_buffers(self._spellings.take(ids))
        bounds = token_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        for start, end, first_token in zip(
            bounds, bounds[1:], np.searchsorted(token_offsets, bounds, "right") - 1
        ):
            text = data[
                start + (start < end and self._has_prefix[ids[first_token]]) : end
            ].tobytes()
            try:
                yield text.decode()
            except UnicodeDecodeError:
                yield re.sub(
                    "[\udc80-\udcff]", "\ufffd", text.decode(errors="surrogateescape")
                )

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        n_rows = (
            DECODE_BATCH_TOKENS * len(id_lists) // (len(id_lists.flatten()) + 1) + 1
        )
        texts = (
            text
            for row in range(0, len(id_lists), n_rows)
            for text in self._decode(id_lists[row : row + n_rows])
        )
        return pc.if_else(
            id_lists.is_valid(), pa.array(texts, pa.string(), size=len(id_lists)), None
        )


@lru_cache(maxsize=4)
def _load_model(model_path: str) -> tuple[bytes, _Encoder, _Decoder]:
    model = PieceModel.load(model_path)
    return model.file_bytes, _Encoder(model), _Decoder(model)


def encode(docs: DataFrame, model_path: str, verify: bool = False) -> DataFrame:
    """Tokenise each row's full text, returning ``doc_id`` and ``ids`` (null for null text, empty for empty text).

    If ``verify`` is set, a ``round_trips`` column reports whether decoding reproduces the input. It is false when
    normalisation changes the text or the text contains a literal ``SPACE_MARK``.

    Rows are encoded independently of each other and of their IDs, and long words are never truncated. BPE ties are
    broken by the leftmost merge, and unigram ties by the path with the longer final piece. Other columns are
    ignored, and empty input returns no rows.
    """
    file_bytes, encoder, decoder = _load_model(model_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalise = sentencepiece.SentencePieceProcessor(
            model_proto=file_bytes
        ).normalize
        memo = MergeOrder.new_memo()
        for batch in split_batches_by_size(batches):
            texts = batch["text"]
            normalised = (
                normalise(text.as_py() or "").replace(SPACE_MARK, " ") for text in texts
            )
            ids = encoder(pa.array(normalised, pa.string(), size=len(texts)), memo)
            ids = pa.ListArray.from_arrays(
                ids.offsets, ids.values, mask=texts.is_null()
            )
            checks = (
                {
                    "round_trips": pc.equal(
                        decoder(ids), texts.cast(pa.string())
                    ).fill_null(True)
                }
                if verify
                else {}
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids} | checks)

    schema = "doc_id bigint, ids array<int>" + (
        ", round_trips boolean" if verify else ""
    )
    return repartition_small_corpus(docs.select(doc_id(), "text")).mapInArrow(
        encode_batches, schema
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text`` (null if ``ids`` is null).

    Control pieces are skipped, null or out-of-range IDs decode as unknown, and each invalid UTF-8 byte becomes U+FFFD.
    """
    decoder = _load_model(model_path)[2]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"doc_id": batch["doc_id"], "text": decoder(batch["ids"])})
            for batch in batches
        )

    id_lists = encoded.select(doc_id(), col("ids").cast("array<int>"))
    return id_lists.mapInArrow(decode_batches, "doc_id bigint, text string")
