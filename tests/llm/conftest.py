"""Fixtures that build small corpora for the corpus operators. All test text is synthetic."""

import pyarrow as pa
import pytest

from tests.llm.corpora import COLLIDING_COLUMN_NAMES


@pytest.fixture(scope="session")
def corpus(spark):
    """Build a corpus from (doc_id, text) pairs, adding columns that collide with internal names."""

    def build_corpus(rows):
        columns = {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
            **{
                name: pa.array([name] * len(rows), pa.string())
                for name in COLLIDING_COLUMN_NAMES
            },
        }
        return spark.createDataFrame(pa.table(columns)).coalesce(2)

    return build_corpus
