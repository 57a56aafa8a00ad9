"""Tests for models and approximate queries, based on error bounds and holdout accuracy."""

import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, to_date

from tests.comparing import assert_matches_sql, assert_rows, connect, collect_rows
from tests.frames import create_df
from tillway.plans import sizing
from tillway.plans.workspace import materialize
from tillway.sales import queries as sales
from tillway.sales.segments import customer_segments
from tillway.sales.sql import CUSTOMER_AVERAGE
from tillway.shop import queries as shop
from tillway.shop.sql import PARSED_TRANSACTIONS
from tillway.trips import queries as trips
from tillway.trips.fares import fit_fare_models, find_overpriced_trips
from tillway.trips.forecast import forecast_demand
from tillway.trips.metrics import timed_trips
from tillway.trips.patterns import fit_patterns, score_patterns
from tillway.trips.schema import LAKE_TRIP
from tillway.trips.sql import TIMED_TRIPS

MONDAY = datetime(2025, 12, 1)


@pytest.fixture(params=["medium_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_to_pandas(query: str, data_dir: str):
    with connect(data_dir) as conn:
        return conn.sql(query).df()


def test_fare_quantiles_are_within_rank_error(spark, data_dir):
    trips_pdf = query_to_pandas(TIMED_TRIPS, data_dir).dropna(
        subset=["location", "fare"]
    )
    fares = {
        location: group.to_numpy(int)
        for location, group in trips_pdf.groupby("location").fare
    }
    quantile_rows = collect_rows(trips.approx_fare_quantiles(spark, data_dir))

    assert {location: n for location, n, *_ in quantile_rows} == {
        k: len(v) for k, v in fares.items()
    }
    for location, n, *estimates in quantile_rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in fares[location]
            assert (fares[location] < estimate).sum() <= (quantile + 0.001) * n + 1
            assert (fares[location] <= estimate).sum() >= (quantile - 0.001) * n - 1


def test_heavy_shoppers_include_all_heavy_hitters_and_no_infrequent_users(
    spark, data_dir
):
    exact_counts = query_to_pandas(
        "FROM shop_transactions", data_dir
    ).user_id.value_counts()
    n = exact_counts.sum()
    approx_rows = collect_rows(shop.approx_heavy_shoppers(spark, data_dir))

    required_users, allowed_users = (
        set(exact_counts[exact_counts >= support * n].index)
        for support in (0.005, 0.004)
    )
    assert (
        required_users
        and required_users <= {user for user, _, _ in approx_rows} <= allowed_users
    )
    assert all(
        abs(count - exact_counts[user]) <= 0.001 * n and total == n
        for user, count, total in approx_rows
    )


def test_approx_distinct_shoppers_are_close_to_exact_counts(spark, data_dir):
    daily_counts_sql = f"""
        SELECT city, "timestamp"::DATE AS day, count(*), count(DISTINCT user_id)
        FROM ({PARSED_TRANSACTIONS}) WHERE city IS NOT NULL AND day IS NOT NULL GROUP BY ALL"""
    with connect(data_dir) as conn:
        exact_rows = sorted(conn.sql(daily_counts_sql).fetchall())
    approx_rows = sorted(collect_rows(shop.live_approx_city_shoppers(spark, data_dir)))

    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    assert all(
        abs(a[3] - b[3]) <= max(2, 0.05 * b[3]) for a, b in zip(approx_rows, exact_rows)
    )


def test_chart_sample_is_representative_of_full_history(spark, data_dir):
    history_df = timed_trips(trips.TRIPS.read(spark, data_dir))
    sample_df = materialize(trips.trip_chart_sample(spark, data_dir))

    assert sample_df.count() == 1000
    assert sample_df.exceptAll(history_df).isEmpty()
    for dimension in ("vehicle_type", "location", to_date("timestamp")):
        sample_counts, history_counts = (
            Counter(collect_rows(df.select(dimension)))
            for df in (sample_df, history_df)
        )
        assert all(
            abs(sample_counts[v] / 1000 - n / history_counts.total()) <= 0.07
            for v, n in history_counts.items()
        )


class TestSegments:
    def segments_of(self, spark, amounts: list[float]) -> list[int]:
        rows = [(f"C{index:02}", amount) for index, amount in enumerate(amounts)]
        segments_df = customer_segments(
            create_df(spark, rows, "customer_id string, total_amount double")
        )
        return [row[-1] for row in sorted(collect_rows(segments_df))]

    def test_clusters_are_compact_ordered_and_cover_all_customers(
        self, spark, data_dir
    ):
        segments_df = sales.sales_customer_segments(spark, data_dir)
        assert_matches_sql(
            segments_df.drop("sale_rows", "segment"), CUSTOMER_AVERAGE, data_dir
        )
        customers_pdf = segments_df.toArrow().to_pandas()
        log_features = np.log(customers_pdf[["sale_rows", "avg_transaction_value"]])
        scaled_features = (log_features - log_features.mean()) / log_features.std(
            ddof=0
        )
        centroids = scaled_features.groupby(customers_pdf.segment).mean()
        sq_distances = (
            (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
        ).sum(axis=2)
        assigned_sq_distances = sq_distances[
            np.arange(len(scaled_features)), customers_pdf.segment - 1
        ]

        assert list(centroids.index) == [1, 2, 3, 4, 5]
        assert (
            customers_pdf.groupby("segment")
            .avg_transaction_value.mean()
            .is_monotonic_increasing
        )
        assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.99
        assert (
            assigned_sq_distances.sum() <= 0.45 * (scaled_features**2).to_numpy().sum()
        )

    def test_partitioning_has_no_effect(self, spark, small_data):
        clean_df = sales.sales_clean(spark, small_data)
        assert_rows(
            customer_segments(clean_df.repartition(5)), customer_segments(clean_df)
        )

    def test_segment_count_is_limited_to_distinct_feature_vectors(self, spark):
        assert self.segments_of(spark, [9.0, 0.1, 9.0, 2.0]) == [3, 1, 3, 2]
        assert self.segments_of(spark, [0.1] * 7) == [1] * 7

    def test_infinite_amount_is_assigned_to_top_segment(self, spark):
        assert self.segments_of(spark, [1.0, float("inf"), 2.0]) == [1, 3, 2]


class TestFareModels:
    def test_perfect_linear_fit_recovers_coefficients_and_flags_no_trips(self, spark):
        linear_rows = [
            (None, "Cab", None, float(km), 500 + 300 * km, MONDAY)
            for km in range(1, 31)
        ]
        small_sample_rows = [
            (None, "Coach", None, float(km), 900 * km, MONDAY) for km in range(1, 30)
        ]
        constant_distance_rows = [
            (None, "Bus", None, 2.0, fare, MONDAY) for fare in range(1, 50)
        ]
        trips_df = create_df(
            spark, linear_rows + small_sample_rows + constant_distance_rows, LAKE_TRIP
        )

        [(vehicle, *model_stats)] = collect_rows(fit_fare_models(trips_df))

        assert (vehicle, model_stats) == (
            "Cab",
            pytest.approx([30, 500, 300, 0], abs=1e-9),
        )
        inflated_df = trips_df.withColumn("fare", col("fare") * 9)
        assert find_overpriced_trips(inflated_df, fit_fare_models(trips_df)).isEmpty()


class TestForecast:
    def forecast(self, spark, trips_per_hour: dict[tuple[str | None, int], int]):
        rows = [
            (None, None, location, None, None, MONDAY + timedelta(hours=hour))
            for (location, hour), count in trips_per_hour.items()
            for _ in range(count)
        ]
        forecast_df = forecast_demand(create_df(spark, rows, LAKE_TRIP)).orderBy(
            "location", "hour_start"
        )
        return forecast_df.toArrow().to_pandas()

    def every_day(self, location: str, hour: int, count: int, days: int = 21) -> dict:
        return {(location, 24 * day + hour): count for day in range(days)}

    def test_outperforms_baseline_on_holdout_week(self, spark, medium_data):
        forecast_pdf = (
            trips.trip_demand_forecast(spark, medium_data).toArrow().to_pandas()
        )
        model_sse, baseline_sse = (
            ((forecast_pdf[prediction_col] - forecast_pdf.actual_trips) ** 2).sum()
            for prediction_col in ("predicted_trips", "baseline_trips")
        )
        assert model_sse <= 0.8 * baseline_sse
        assert set(forecast_pdf.groupby("location").size()) == {168}
        assert forecast_pdf.predicted_trips.between(0, 1e6).all()

    def test_actuals_and_baseline_are_exact(self, spark):
        history = {**self.every_day("A", 8, 5), ("Rare", 3): 19, (None, 3): 99}
        forecast_pdf = self.forecast(spark, history)

        assert set(forecast_pdf.location) == {"A"}
        assert forecast_pdf.hour_start[0].replace(tzinfo=None) == MONDAY + timedelta(
            days=14
        )
        assert list(forecast_pdf.actual_trips) == ([0] * 8 + [5] + [0] * 15) * 7
        assert set(forecast_pdf.baseline_trips) == {70 / 336}

    def test_fits_each_location_and_ignores_spikes_and_holdout_data(self, spark):
        history = {
            **self.every_day("A", 8, 20),
            **self.every_day("B", 17, 20),
            ("A", 50): 900,
        }
        forecast_pdf = self.forecast(spark, history)
        holdout_overrides = {("A", 24 * 15): 400, ("B", 24 * 16 + 17): 0}
        perturbed_forecast_pdf = self.forecast(spark, {**history, **holdout_overrides})

        assert (
            forecast_pdf.predicted_trips - forecast_pdf.actual_trips
        ).abs().max() < 2
        assert list(perturbed_forecast_pdf.predicted_trips) == list(
            forecast_pdf.predicted_trips
        )

    def test_fits_with_single_training_day(self, spark):
        forecast_pdf = self.forecast(spark, self.every_day("A", 8, 30, days=8))
        assert list(forecast_pdf.predicted_trips) == pytest.approx(
            list(forecast_pdf.actual_trips)
        )


class TestUnusualPatterns:
    def commutes(self, count: int) -> list[tuple]:
        """Generate synthetic trips: morning scooters in Hills and evening coaches in Coast."""
        rng = random.Random(count)
        profiles = [("Scooter", "Hills", 2, 8), ("Coach", "Coast", 20, 18)]
        return [
            (
                None,
                vehicle,
                location,
                km,
                round(3000 * km),
                MONDAY + timedelta(hours=hour),
            )
            for vehicle, location, mean_km, hour in rng.choices(profiles, k=count)
            for km in [mean_km * rng.uniform(0.8, 1.2)]
        ]

    @pytest.mark.parametrize("broadcast_limit", [sizing.MAX_BROADCAST_BYTES, 0])
    def test_rare_combinations_of_common_values_score_highest(
        self, spark, monkeypatch, broadcast_limit
    ):
        monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", broadcast_limit)
        model_df = materialize(
            fit_patterns(create_df(spark, self.commutes(4000), LAKE_TRIP))
        )
        morning = MONDAY + timedelta(hours=8)
        evening = MONDAY + timedelta(hours=18)
        anomalies = [
            ("fare", "Scooter", "Hills", 2.0, 60_000, morning),
            ("hour", "Scooter", "Hills", 2.0, 6_000, evening),
            ("vehicle", "Coach", "Hills", 20.0, 60_000, morning),
            ("distance", "Scooter", "Hills", 20.0, 60_000, morning),
            ("place", "Scooter", "Moon", 2.0, 6_000, morning),
        ]
        holdout_df = create_df(spark, self.commutes(200) + anomalies, LAKE_TRIP)

        scored_pdf = score_patterns(holdout_df, model_df).toArrow().to_pandas()

        top_pdf = scored_pdf.nlargest(len(anomalies), "score")
        assert len(scored_pdf) == 205 and np.isfinite(scored_pdf.score).all()
        assert list(top_pdf.main_reason) == list(top_pdf.trip_id)

    def test_separates_inflated_from_normal_fares_in_holdout_week(
        self, spark, medium_data
    ):
        history_df = timed_trips(trips.TRIPS.read(spark, medium_data))
        is_holdout = col("timestamp") >= "2025-12-22"
        model_df = materialize(fit_patterns(history_df.where(~is_holdout)))
        normal_df = history_df.where(is_holdout & (col("fare") > 0))
        inflated_df = normal_df.withColumn("fare", col("fare") * 3)

        normal_pdf = score_patterns(normal_df, model_df).toArrow().to_pandas()
        inflated_pdf = score_patterns(inflated_df, model_df).toArrow().to_pandas()

        roc_auc = np.searchsorted(
            np.sort(normal_pdf.score), inflated_pdf.score
        ).mean() / len(normal_pdf)
        assert roc_auc > 0.97
        assert normal_pdf.is_unusual.mean() < 0.05
