import os

import pytest

from tessera.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("tessera-tests", cores="4", shuffle_partitions=4)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def out_dir(spark):
    from tessera.session import work_dir

    return work_dir(spark, "tests")


def lines_df(spark, rows, book_id=1):
    """Book lines built from plain strings, one line each (made up for the tests)."""
    data = [(i + 1, book_id, "t", "en", i + 1, text) for i, text in enumerate(rows)]
    return spark.createDataFrame(data, "line_id bigint, book_id bigint, title string, lang string, line_no int, text string")
