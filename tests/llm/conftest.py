from __future__ import annotations

from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.examples import DOCUMENTS_SCHEMA, make_edge_case_rows

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = """size shard slot group offset row key node score lang_pred spans token_ids votes signals kept toxic weight
grade rank position queue draw _draw _slice _salt shingles component_id any marked""".split()


@pytest.fixture
def odd_documents(table) -> DataFrame:
    return table(DOCUMENTS_SCHEMA, make_edge_case_rows()).withColumns(
        {name: lit("theirs") for name in CONFLICTING_COLUMNS}
    )


@pytest.fixture
def no_documents(table) -> DataFrame:
    return table(DOCUMENTS_SCHEMA, [])


@pytest.fixture(scope="session")
def sample_rows(sample_tables) -> Callable[[str], list[dict]]:
    return lambda name: pq.read_table(f"{sample_tables}/{name}.parquet").to_pylist()
