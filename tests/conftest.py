import pytest

from sheafmill.sources.inputs import create_literal_df
from sheafmill.sources.names import unique_name
from sheafmill.sources.warehouse import Warehouse
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import data_dir, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["sample", "odd"])
def tables_dir(request, odd_dir):
    """Return a folder of input tables, parametrized over sample data and generated edge cases."""
    return data_dir("sf0.01") if request.param == "sample" else odd_dir


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark, str(tmp_path / "the team's tables"), schema=unique_name("test")
    )


@pytest.fixture
def table(spark):
    """Return a factory that creates a DataFrame from a DDL schema and rows."""
    return lambda schema, *rows: create_literal_df(spark, rows, schema)
