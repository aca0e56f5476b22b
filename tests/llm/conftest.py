import pytest
from pyspark.sql import DataFrame

from tests.llm import made_up
from tests.made_up import make_dataframe


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> DataFrame:
    """Documents with nulls, empty and very long texts, a duplicate row and conflicting column names."""
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    made_up.with_conflicting_columns(
        made_up.make_documents_from_rows(spark, made_up.EDGE_CASE_ROWS)
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def empty(spark) -> DataFrame:
    return made_up.make_documents(spark, [])


@pytest.fixture(scope="session")
def corpus(test_data) -> str:
    """Directory containing the smallest recorded corpus."""
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def labelled(spark, tmp_path_factory) -> str:
    """Directory containing synthetic ``documents``, each with a row in ``labels``."""
    data_dir = tmp_path_factory.mktemp("labelled")
    rows = made_up.generate_labelled_texts()
    documents_df = made_up.make_documents(
        spark, (text for text, _, _ in rows), sources=3
    )
    labels_df = make_dataframe(
        spark, made_up.LABELS_SCHEMA, [(n, *row[1:]) for n, row in enumerate(rows)]
    )
    documents_df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)
