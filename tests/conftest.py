import os
from contextlib import contextmanager

import pytest

from tenderspark import storage
from tenderspark.session import build_session
from tenderspark.sources.tables import Tables
from tests import odd_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        # Use a time zone with daylight saving to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    # Retry each failed task once to mimic cluster behavior.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def tables(spark, sample_folder, tmp_path_factory) -> Tables:
    """Return the sample tables with edge-case rows added."""
    folder = str(tmp_path_factory.mktemp("tables"))
    odd_rows.write_tables(sample_folder, folder)
    return Tables(spark, folder)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "job output")


@pytest.fixture
def stopped_before_commit(monkeypatch):
    """Return a context manager that fails a job between writing and committing a batch under a given folder."""
    original_create_marker = storage.create_marker

    @contextmanager
    def inject_commit_failure(folder: str = ""):
        def fail_on_commit(spark, path: str) -> None:
            if f"{folder}/_commits" in path:
                raise RuntimeError("stopped on purpose")
            original_create_marker(spark, path)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(storage, "create_marker", fail_on_commit)
            yield

    return inject_commit_failure
