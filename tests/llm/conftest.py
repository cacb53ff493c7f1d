"""Tokenizer and edge-case data fixtures for the corpus operator tests."""

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import make_edge_case_rows, write_corpus
from wagelens.llm.subwords import BYTE_BPE, WORD_BPE, get_tokenizer_path
from wagelens.sources.tables import create_small_dataframe


@pytest.fixture(scope="session")
def byte_tokenizer():
    return Tokenizer.from_file(get_tokenizer_path(BYTE_BPE))


@pytest.fixture(scope="session")
def word_tokenizer():
    return Tokenizer.from_file(get_tokenizer_path(WORD_BPE))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of edge-case documents with null, duplicate and orphaned labels."""
    labels = [(0, 0), (3, 1), (3, 0), (4, None), (None, 1), (999, 1), (5, 0)]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), make_edge_case_rows(), labels
    )


@pytest.fixture(scope="session")
def odd_docs(spark, odd_dir):
    """Null, empty, long and duplicate documents, plus columns that collide with internal names."""
    return spark.read.parquet(f"{odd_dir}/documents.parquet")


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_small_dataframe(
        spark, [], "doc_id long, text string, lang string, toxic int"
    )
