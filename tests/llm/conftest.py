import pytest

from tests.helpers import create_df
from tests.llm.helpers import CONFLICTING_COLUMNS


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory for small DataFrames (documents by default) with extra columns to expose name collisions."""

    def build_df(rows, schema="doc_id bigint, text string"):
        extra_ddl = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
        return create_df(
            spark,
            [(*row, *CONFLICTING_COLUMNS) for row in rows],
            f"{schema}, {extra_ddl}",
        )

    return build_df
