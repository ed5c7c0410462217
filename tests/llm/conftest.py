import pytest

from tenderspark.llm.queries import read_table
from tests.llm.corpus import make_documents_df, make_edge_case_rows


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_documents_df(spark, make_edge_case_rows())


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def corpus_folder(spark, sample_folder, tmp_path_factory) -> str:
    """Write a copy of the sample corpus with edge-case documents appended and return its folder."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    edge_cases_df = make_documents_df(
        spark, [(10**12 + i, text) for i, (_, text) in enumerate(make_edge_case_rows())]
    )
    for name in ("documents", "labels", "benchmark", "pages"):
        df = read_table(spark, sample_folder, name)
        if name == "documents":
            df = df.unionByName(edge_cases_df, allowMissingColumns=True)
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder
