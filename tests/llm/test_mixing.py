"""Tests that source mixing matches target weights, uses Poisson sampling and is independent of partitioning."""

import math
from collections import Counter
from itertools import accumulate, count

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from cabledger.llm import mixing
from cabledger.llm.mixing import (
    mix_sources,
    resample_documents,
    poisson_quantile,
    training_mix,
)
from tests.llm.support import (
    assert_no_python_udfs,
    make_docs_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    make_df,
    get_query_plan,
    collect_sorted_rows,
    settings,
)

SOURCE_SIZES = {"web": 9000, "books": 1000, None: 250}


@pytest.fixture
def docs(spark):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    return make_docs_df(
        spark, [(doc_id, "text", "en", source) for doc_id, source in enumerate(sources)]
    )


def test_poisson_quantile_matches_reference_for_small_and_large_means(spark):
    def reference_quantile(mean, probability):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return (
            next(k for k, cdf in enumerate(accumulate(pmf)) if cdf >= probability)
            if mean
            else 0
        )

    means = (0.0, 0.01, 1.0, 7.5, 180.0, 190.0, 900.0, 50_000.0)
    cases = [
        (mean, probability)
        for mean in means
        for probability in (1e-12, 0.01, 0.37, 0.5, 0.93, 0.999999)
    ]
    result = make_df(spark, cases, "mean double, p double").select(
        "*", poisson_quantile(col("mean"), col("p"))
    )
    assert_same_rows(result, [(*case, reference_quantile(*case)) for case in cases])


def test_source_proportions_match_target_weights(docs):
    mixed_df = mix_sources(docs, {"books": 3, None: 1, "absent": 9}, epochs=2)
    assert dict(
        collect_sorted_rows(mixed_df.groupBy("source").count())
    ) == pytest.approx({"books": 15_000, None: 5000}, rel=0.05)
    copy_counts = [
        size
        for _, size in collect_sorted_rows(
            mixed_df.where("source = 'books'").groupBy("doc_id").count()
        )
    ]
    assert np.var(copy_counts) == pytest.approx(15, rel=0.15)


def test_default_weight_is_square_root_of_source_size(docs):
    scale = sum(SOURCE_SIZES.values()) / sum(map(math.sqrt, SOURCE_SIZES.values()))
    expected = {
        source: scale * math.sqrt(size) for source, size in SOURCE_SIZES.items()
    }
    assert dict(
        collect_sorted_rows(mix_sources(docs).groupBy("source").count())
    ) == pytest.approx(expected, rel=0.1)


def test_row_order_is_random_and_independent_of_partitioning(spark, docs, monkeypatch):
    ordered_ids = mix_sources(docs).toArrow()["doc_id"].to_pylist()
    assert abs(np.corrcoef(ordered_ids, range(len(ordered_ids)))[0, 1]) < 0.05
    assert ordered_ids != mix_sources(docs, seed=1).toArrow()["doc_id"].to_pylist()
    monkeypatch.setattr(mixing, "MAX_BROADCAST_SOURCES", 1)
    monkeypatch.setattr(mixing, "COPIES_PER_TASK", 2)
    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert (
            ordered_ids
            == resample_documents(docs.repartition(5)).toArrow()["doc_id"].to_pylist()
        )


def test_partitions_are_balanced_without_range_partitioning(spark, docs):
    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        mixed_df = mix_sources(docs)
        partition_sizes = [
            size
            for _, size in collect_sorted_rows(
                mixed_df.groupBy(spark_partition_id()).count()
            )
        ]
        assert partition_sizes == pytest.approx(
            [sum(SOURCE_SIZES.values()) / 7] * 7, rel=0.1
        )
        assert "rangepartitioning" not in get_query_plan(mixed_df)


def test_sample_mix_preserves_text_and_numbers_copies_sequentially(
    spark, sample_dir, sample_texts
):
    mixed_df = training_mix(spark, sample_dir)
    rows = collect_sorted_rows(mixed_df.select("doc_id", "copy_no", "text"))
    copy_counts = Counter(doc_id for doc_id, *_ in rows)
    assert rows == [
        (doc_id, copy_no, sample_texts[doc_id])
        for doc_id in sorted(copy_counts)
        for copy_no in range(copy_counts[doc_id])
    ]
    assert len(rows) == pytest.approx(len(sample_texts), rel=0.12)
    assert_no_python_udfs(mixed_df)


def test_handles_edge_case_rows_and_empty_or_negative_weights(spark):
    docs = with_conflicting_columns(make_docs_df(spark, make_edge_case_rows()))
    mixed_df = resample_documents(docs, epochs=30)
    assert mixed_df.dtypes == docs.dtypes
    assert set(
        collect_sorted_rows(mixed_df.select("doc_id", "text", "lang", "source"))
    ) == set(make_edge_case_rows())
    assert mix_sources(docs).dtypes[-2:] == [
        ("copy_no", "bigint"),
        ("shuffle_key", "bigint"),
    ]
    assert (
        mix_sources(docs, {}).isEmpty()
        and mix_sources(make_docs_df(spark, [])).isEmpty()
    )
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(docs, {"web": -1})
