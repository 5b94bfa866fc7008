import pytest

from tests.llm.corpora import TEXT_SCHEMA, make_edge_case_texts, add_conflicting_columns
from tests.support import get_sample_data_dir


@pytest.fixture
def odd_documents(spark):
    return add_conflicting_columns(
        spark.createDataFrame(make_edge_case_texts(), TEXT_SCHEMA)
    )


@pytest.fixture
def no_documents(spark):
    return spark.createDataFrame(
        [], f"{TEXT_SCHEMA}, lang string, source string, n_chars long"
    )


@pytest.fixture
def corpus_dir():
    return get_sample_data_dir("sf0.001")
