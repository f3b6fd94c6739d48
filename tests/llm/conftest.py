import os

import pytest
from tokenizers import Tokenizer

from parcelwatch.llm.vocabulary import DEFAULT_TOKENIZER, load_vocabulary
from tests.llm.corpora import make_df


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def tokenizer(vocabulary):
    """Load the Hugging Face tokenizer used as the reference for expected token ids."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


@pytest.fixture
def documents(spark):
    """Return a factory for (doc_id, text) DataFrames, with any additional named columns set to ``"extra"``."""

    def make_documents(rows, *extra_columns: str):
        extra_ddl = "".join(f", `{name}` string" for name in extra_columns)
        return make_df(
            spark,
            [(*row, *["extra"] * len(extra_columns)) for row in rows],
            f"doc_id long, text string{extra_ddl}",
        )

    return make_documents
