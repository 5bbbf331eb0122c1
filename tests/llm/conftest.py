import duckdb
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from farelane.llm.encoders import JsonEncoder, read_vocabulary
from farelane.llm.queries import BYTE_BPE_FILE, SENTENCEPIECE_FILE
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def odd(spark):
    return with_conflicting_columns(documents(spark, make_edge_case_rows()).coalesce(3))


@pytest.fixture(scope="session")
def empty(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def corpus_dir(sample_tables):
    return str(sample_tables / "sf0.01")


@pytest.fixture(scope="session")
def corpus_duck(corpus_dir):
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
    return connection


@pytest.fixture(scope="session")
def encoder():
    return JsonEncoder.from_file(BYTE_BPE_FILE)


@pytest.fixture(scope="session")
def library_ids():
    """A function that returns the reference token IDs for a whole text, using the `tokenizers` library."""
    tokenizer = Tokenizer.from_buffer(read_vocabulary(BYTE_BPE_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sentencepiece():
    return SentencePieceProcessor(model_proto=read_vocabulary(SENTENCEPIECE_FILE))
