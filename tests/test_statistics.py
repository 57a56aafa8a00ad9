"""Test estimators, model fitting and sampling against Python references and error bounds."""

import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, floor, lit, when

from tests.comparing import assert_rows, collect_rows
from tests.frames import create_df
from tillway.operators.clustering import fit_centres, nearest_centre
from tillway.operators.sampling import uniform_sample
from tillway.operators.statistics import (
    approx_quantiles,
    frequent_values,
    lower_medians,
    sigma_clip,
    value_block,
)
from tillway.plans import sizing
from tillway.plans.execution import session_setting


def create_histogram_df(spark, values_by_key: dict):
    rows = [
        (k, v, n)
        for k, values in values_by_key.items()
        for v, n in Counter(values).items()
    ]
    return create_df(spark, rows, "key string, value int, n long")


def test_lower_medians_are_exact_and_ignore_nulls(spark):
    rng = random.Random(0)
    values_by_key = {
        "even": [4, 1, 3, 2],
        "across blocks": [-1025, -1, 0, 1024],
        "hot": [1] + [7000] * 9,
        "wide": [rng.randrange(-(10**5), 10**5) for _ in range(5001)],
    }
    rows = [
        (key, value)
        for key, values in values_by_key.items()
        for value in [*values, None, None]
    ]
    df = create_df(spark, [*rows, ("only null", None)], "key string, value long")
    block_counts_df = df.groupBy("key", value_block("value")).agg(
        F.count("*").alias("row_count")
    )
    assert_rows(
        lower_medians(df, block_counts_df, ["key"], "value"),
        [(key, statistics.median_low(values)) for key, values in values_by_key.items()],
    )


def test_quantiles_are_within_rank_error_bound(spark):
    rng = random.Random(1)
    values_by_key = {
        "wide": [rng.randrange(-1000, 10**6) for _ in range(60_000)],
        "one": [5],
    }
    rows = [(key, value) for key, values in values_by_key.items() for value in values]
    df = create_df(
        spark,
        [*rows, ("one", None), ("none", None), (None, 3)],
        "key string, value int",
    )
    quantiles = {"p50": 0.5, "p99": 0.99}

    actual = collect_rows(
        approx_quantiles(df.repartition(7), "key", "value", quantiles, 0.001)
    )

    assert {row[0] for row in actual} == set(values_by_key)
    for key, count, *estimates in actual:
        assert count == len(values_by_key[key])
        for quantile, estimate in zip(quantiles.values(), estimates):
            assert estimate in values_by_key[key]
            assert (
                sum(value < estimate for value in values_by_key[key])
                <= (quantile + 0.001) * count + 1
            )
            assert (
                sum(value <= estimate for value in values_by_key[key])
                >= (quantile - 0.001) * count - 1
            )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(
    spark, adaptive
):
    bucket = col("id") % 10_000
    frequent_user = (
        when(bucket < 3333, -1).when(bucket < 3383, -2).when(bucket < 3422, -3)
    )
    users_df = spark.range(600_000, numPartitions=3).select(
        coalesce(frequent_user, "id").alias("user")
    )
    with_nulls_df = users_df.union(spark.range(9_000).select(lit(None).cast("long")))

    with session_setting(spark, "spark.sql.adaptive.enabled", adaptive):
        actual = collect_rows(
            frequent_values(with_nulls_df, "user", share=0.005, error=0.001)
        )

    exact_counts = {-1: 3333 * 60, -2: 50 * 60}
    assert {user for user, _, _ in actual} == set(exact_counts)
    assert all(
        abs(n - exact_counts[user]) <= 600 and total == 600_000
        for user, n, total in actual
    )


def reference_sigma_clip(values: list[int], sigmas: float) -> tuple:
    for iteration in range(len(values)):
        mean, stddev = statistics.fmean(values), statistics.pstdev(values)
        inliers = [value for value in values if abs(value - mean) <= sigmas * stddev]
        if len(inliers) == len(values):
            return iteration, len(values), mean, stddev
        values = inliers


@pytest.mark.parametrize("broadcast_limit", [sizing.MAX_BROADCAST_BYTES, 0])
def test_sigma_clip_iterates_until_convergence(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", broadcast_limit)
    rng = random.Random(2)
    values_by_key = {
        "one outlier per pass": [10] * 40 + [10 * 9**power for power in range(1, 9)],
        "both tails": [round(rng.gauss(5000, 100)) for _ in range(500)]
        + [1, 2, 90_000],
        "exactly on the fence": [100] * 27 + [200] * 3,
        "large and close": [2**31 - 1 - rng.randrange(5) for _ in range(200)],
        "constant": [7] * 30,
    }
    actual_df = sigma_clip(
        create_histogram_df(spark, {**values_by_key, None: [1, 2]}),
        "key",
        "value",
        "n",
        3,
    )
    assert_rows(
        actual_df,
        [
            (key, *reference_sigma_clip(values, 3))
            for key, values in values_by_key.items()
        ],
    )


class TestClustering:
    def assign(self, spark, points, k):
        points_df = create_df(spark, points, "x double, y double")
        cluster_col = nearest_centre(col("x"), col("y"), fit_centres(points_df, k))[
            "cluster"
        ]
        return [
            cluster_id for (cluster_id,) in collect_rows(points_df.select(cluster_col))
        ]

    def test_finds_well_separated_clusters(self, spark):
        rng = random.Random(3)
        centroids = [(0, 0), (10, 0), (0, 10)]
        points = [
            (rng.gauss(x, 1), rng.gauss(y, 1)) for x, y in centroids for _ in range(100)
        ]
        labels = np.reshape(self.assign(spark, points, 3), (3, 100))
        assert sorted(tuple(set(blob_labels)) for blob_labels in labels) == [
            (0,),
            (1,),
            (2,),
        ]

    def test_no_empty_clusters_when_points_share_grid_cell(self, spark):
        points = [(n * 1e-6, 0.0) for n in range(8)] + [(100.0, 100.0)]
        assert len(set(self.assign(spark, points, 5))) == 5

    def test_one_cluster_per_distinct_point_when_fewer_than_k(self, spark):
        labels = self.assign(spark, [(0.1, 0.7)] * 7 + [(0.3, 0.7)] * 3, 5)
        assert sorted(Counter(labels).values()) == [3, 7]


class TestUniformSample:
    @pytest.fixture
    def rows(self, spark):
        """Return 30,000 rows: a third identical, a third in duplicate pairs and a third unique."""
        row_id = col("id")
        kind = when(row_id < 10_000, "hot").when(row_id < 20_000, "pair")
        value = (
            when(kind == "hot", 0)
            .when(kind == "pair", floor(row_id / 2))
            .otherwise(row_id)
        )
        return spark.range(30_000).select(kind.alias("kind"), value.alias("value"))

    def test_samples_duplicates_as_separate_rows(self, rows):
        sample = collect_rows(uniform_sample(rows, 900))
        assert len(sample) == 900
        assert not Counter(sample) - Counter(collect_rows(rows))
        assert all(
            250 < count < 350 for count in Counter(kind for kind, _ in sample).values()
        )

    def test_sample_depends_on_seed_but_not_partitioning_or_order(self, rows):
        sample = Counter(collect_rows(uniform_sample(rows, 100)))
        shuffled_df = rows.repartition(5).sortWithinPartitions(desc("value"))
        assert Counter(collect_rows(uniform_sample(shuffled_df, 100))) == sample
        assert Counter(collect_rows(uniform_sample(rows, 100, seed=7))) != sample

    def test_returns_all_rows_when_input_fits_in_sample(self, spark):
        small_df = create_df(
            spark, [(None, float("nan"))] * 3 + [("a", None)], "a string, x double"
        )
        assert_rows(uniform_sample(small_df, 4), small_df)
