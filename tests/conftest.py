"""Fixtures shared by all tests."""

import pytest

from barlake import Lake, Layout
from barlake.operators.slices import SLICE_ROWS_SETTING
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import TINY_SLICE_ROWS, create_local_session, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture
def lake(spark, tmp_path):
    database = f"test_{abs(hash(tmp_path))}"
    return Lake.under(
        spark, str(tmp_path / "someone's lake"), database, Layout(ticker_buckets=8)
    )


@pytest.fixture
def tiny_slices(spark):
    """Lower the slice size so that even series of a few dozen rows are split."""
    with settings(spark, {SLICE_ROWS_SETTING: TINY_SLICE_ROWS}):
        yield
