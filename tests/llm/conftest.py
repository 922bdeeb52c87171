import pytest

from forgelake.llm.tokenization import load_tokenizer
from forgelake.operators.joins import BROADCAST_ROWS


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcasting so that size-checked joins use their large-data code path."""
    spark.conf.set(BROADCAST_ROWS, "-1")
    yield
    spark.conf.unset(BROADCAST_ROWS)


@pytest.fixture(scope="session")
def word_tokenizer():
    return load_tokenizer("word_bpe_49k.json")


@pytest.fixture(scope="session")
def byte_tokenizer():
    return load_tokenizer("byte_bpe_50k.json")
