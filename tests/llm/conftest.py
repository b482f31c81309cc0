import pytest

from tests.llm.reference import ODD_TEXTS

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, keep_id long, token_ids string"


@pytest.fixture()
def make_documents(spark):
    """Documents from texts, numbered from 0, with extra columns whose names operators use for their own results."""
    def build(texts):
        rows = [(i, t, None, "s", None if t is None else len(t), 1.5, -1, "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA).repartition(3)
    return build


@pytest.fixture()
def odd_documents(make_documents):
    return make_documents(ODD_TEXTS)


@pytest.fixture(scope="session")
def given_documents(spark, data_root):
    """Documents of the smallest tables, and their rows for the plain versions."""
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    return documents, [(r["doc_id"], r["text"]) for r in documents.collect()]
