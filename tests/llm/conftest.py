"""Fixtures providing small test corpora."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tallymill.llm.jobs import PIECE_MODEL
from tallymill.llm.tokens import resolve_tokenizer_path
from tests.support import data_dir

# Column names that the operators also use for the columns they create.
CONFLICTING_COLUMNS = (
    "row",
    "id_key",
    "text_key",
    "kept",
    "score",
    "fingerprint",
    "root",
    "ids",
    "n_words",
    "lang_pred",
    "size",
)


@pytest.fixture(scope="session")
def corpus(frame):
    """Return a factory that creates a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` tuples.

    Extra columns are added to expose column name collisions.
    """

    def create_docs_df(rows):
        docs_df = frame(
            [(*row, None)[:3] for row in rows],
            "doc_id bigint, text string, lang string",
        )
        return docs_df.withColumns(
            {col_name: lit("extra") for col_name in CONFLICTING_COLUMNS}
        ).repartition(2)

    return create_docs_df


@pytest.fixture
def prose():
    """Return a factory for texts of random words, seeded to give the same sequence in every test."""
    rng = random.Random(7)
    return lambda n_words: " ".join(
        "".join(rng.choices("abcdeéfghij", k=rng.randint(2, 7))) for _ in range(n_words)
    )


@pytest.fixture(scope="session")
def small_dir():
    """Return the directory of realistic tables at the smallest scale factor."""
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_docs(small_dir):
    """Return the documents in ``small_dir`` as ``(doc_id, text, lang)`` tuples."""
    table = pq.read_table(
        f"{small_dir}/documents.parquet", columns=["doc_id", "text", "lang"]
    )
    return list(zip(*table.to_pydict().values()))


@pytest.fixture(scope="session")
def piece_model():
    """Return the path to the public SentencePiece model."""
    return resolve_tokenizer_path(PIECE_MODEL)
