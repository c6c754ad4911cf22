"""Check that every query expressible in SQL exactly matches its reference SQL result."""

from pathlib import Path

import pytest

from landfall.catalogue import QUERIES
from landfall.session import session_settings
from tests.comparing import LARGE_DATA_CONF, EXACT_QUERIES, compare_selected_queries


@pytest.fixture(scope="module")
def usual(spark, data_root, request):
    return compare_selected_queries(
        spark, data_root / "sf0.01", request, test_on_the_data_set
    )


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir, request):
    with session_settings(spark, LARGE_DATA_CONF):
        return compare_selected_queries(
            spark, awkward_dir, request, test_on_awkward_rows
        )


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_on_the_data_set(usual, name):
    usual[name].result()


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_on_awkward_rows(awkward, name):
    awkward[name].result()


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"`{name}`" not in query_docs] == []
