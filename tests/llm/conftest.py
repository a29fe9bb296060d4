from collections.abc import Iterable

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import EDGE_CASE_ROWS, TEXT_SCHEMA

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = """amount cell chance component_id copies count digest draw expected_grade features
    fingerprint grade high ids kept key lang_pred least low mass n_rows n_tokens n_words node pieces
    place pre_token rank score secrets shard size target unit votes weight a.b""".split()


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory for document DataFrames with extra columns to expose name collisions."""

    def build(rows: Iterable[tuple], schema: str = TEXT_SCHEMA):
        return (
            frame(schema, rows)
            .coalesce(2)
            .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
        )

    return build


@pytest.fixture(scope="session")
def odd_docs(documents):
    return documents(EDGE_CASE_ROWS)
