"""Use few shuffle partitions and disable auto-broadcast, so small corpora run quickly with large-corpus query plans."""

import pyarrow.parquet as pq
import pytest

from tests.support import settings


@pytest.fixture(autouse=True)
def large_corpus_plans(spark):
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
