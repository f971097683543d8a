"""Tests that sketch estimates stay within their documented error bounds."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from cabledger import expected
from cabledger.operators import bloom
from cabledger.sources import dataset
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_rides(data_dir, sql):
    return collect_sorted_rows(
        run_sql(data_dir, f"WITH rides AS ({expected.sql('rides')}) {sql}")
    )


def assert_estimates_close(estimates, exact_counts):
    for estimate, exact_count in zip(estimates, exact_counts, strict=True):
        assert estimate > 0 and abs(estimate - exact_count) <= max(
            2, 0.05 * exact_count
        )


def assert_frequent_clients(frequent_clients, exact_counts):
    total = sum(exact_counts.values())
    assert {client_id for client_id, *_ in frequent_clients} >= {
        client_id for client_id, count in exact_counts.items() if count >= 0.005 * total
    }
    for client_id, estimated_count, total_events in frequent_clients:
        assert total_events == total
        assert exact_counts[client_id] >= 0.004 * total
        assert abs(estimated_count - exact_counts[client_id]) <= 0.001 * total


def test_bloom_filter_is_much_smaller_than_raw_ids(spark, large_dir, tmp_path):
    rides_df = dataset.rides(spark, large_dir)
    bloom.build(rides_df, "ride_id").write.parquet(str(tmp_path / "filter"))
    id_bytes = (
        rides_df.select("ride_id")
        .distinct()
        .agg(F.sum(octet_length("ride_id")))
        .first()[0]
    )
    assert sum(map(os.path.getsize, tmp_path.glob("filter/*.parquet"))) < id_bytes / 10
