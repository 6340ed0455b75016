import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from transferlens.llm.bpe import DEFAULT_TOKENIZER
from transferlens.sources.tables import table_path


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


@pytest.fixture(scope="session")
def small_texts(small_data):
    """Return the texts of the small dataset, ordered by ``doc_id``, which starts at 0."""
    return (
        pq.read_table(table_path(small_data, "documents"))
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
