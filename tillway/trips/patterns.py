"""Multivariate anomaly scoring of trips by location, hour, vehicle type, distance and fare.

A trip's probability is factored into conditional distributions: location; hour and vehicle type
given location; distance given vehicle type; and fare given vehicle type, distance and hour. The
model learns each feature value's frequency in its context, and the mean and variance of log fares
per context. A trip's score sums the surprisal of its features. A coach fare on a short scooter
ride therefore scores high even though neither value is rare on its own.

Trips must come from ``metrics.timed_trips``.
"""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    element_at,
    greatest,
    isnotnull,
    lit,
    ln,
    log2,
    posexplode,
    rint,
    signum,
    when,
    xxhash64,
)

from tillway.functions.keys import all_of, row_hash
from tillway.functions.measures import sum_or_zero
from tillway.functions.times import utc_hour
from tillway.plans.sizing import broadcast_if_small

# Trips scoring above this many bits are flagged. 8 bits is 256 times rarer than a typical trip.
UNUSUAL_SCORE_THRESHOLD = 8.0

# A combination of features whose values are counted jointly.
Pattern = tuple[str, ...]

# Maps each score component to its feature and conditioning contexts, from general to specific.
_CATEGORICAL_FEATURES = {
    "place": ("location", [()]),
    "hour": ("hour", [(), ("location",)]),
    "vehicle": ("vehicle_type", [(), ("location",)]),
    "distance": ("distance_band", [(), ("vehicle_type",)]),
    "fare": ("fare_sign", [()]),
}
# Conditioning contexts for scoring positive fare amounts, from general to specific.
_FARE_CONTEXTS = [
    ("fare_sign",),
    ("distance_band",),
    ("vehicle_type", "distance_band"),
    ("vehicle_type", "distance_band", "hour"),
]
_PATTERNS = sorted(
    {
        (*context, feature)
        for feature, contexts in _CATEGORICAL_FEATURES.values()
        for context in contexts
    }
    | set(_FARE_CONTEXTS)
)
# Every pattern is a subset of one of these cubes, so only they are aggregated from the raw trips.
_CUBES = [
    ("location", "vehicle_type", "hour"),
    ("vehicle_type", "hour", "distance_band", "fare_sign"),
]
_TOTAL_COLUMNS = ["trip_count", "priced_count", "log_fare_sum", "log_fare_squares"]

# Smoothing pseudocounts: a context outweighs its parent at about this many trips or fares.
_PRIOR_TRIPS = 20
_PRIOR_FARES = 5
# Degrees of freedom of the Student's t-distribution used to model log fares.
_FARE_TAIL = 8
_BANDS_PER_DOUBLING = 3


def _code_column_name(feature: str) -> str:
    return f"_{feature}_code"


def _pattern_key(pattern: Pattern) -> Column:
    return xxhash64(lit(_PATTERNS.index(pattern)), *map(_code_column_name, pattern))


def _encode_features(trips: DataFrame) -> DataFrame:
    """Add ``log_fare`` and a non-null 64-bit hash of each feature value."""
    distance = col("distance")
    distance_band = rint(log2(distance) * _BANDS_PER_DOUBLING)
    features = trips.withColumns(
        {
            "hour": utc_hour(col("timestamp")),
            "distance_band": when(distance <= 0, float("-inf")).otherwise(
                distance_band
            ),
            "fare_sign": signum("fare"),
            "log_fare": ln("fare"),
        }
    )
    return features.withColumns(
        {
            _code_column_name(name): row_hash([name])
            for name, _ in _CATEGORICAL_FEATURES.values()
        }
    )


def fit_patterns(trips: DataFrame) -> DataFrame:
    """Fit the model by aggregating counts and log-fare sums per ``pattern_no`` and hashed ``key``.

    Model size scales with the number of locations and vehicle types, not the number of trips.
    """
    log_fare = col("log_fare")
    agg_exprs = [
        F.count("*"),
        F.count(log_fare),
        F.sum(log_fare),
        F.sum(log_fare * log_fare),
    ]
    grouping_sets = [
        [_code_column_name(feature) for feature in cube] for cube in _CUBES
    ]
    grouped = _encode_features(trips).groupingSets(
        grouping_sets, *dict.fromkeys(chain(*grouping_sets))
    )
    cube_totals = grouped.agg(
        *(expr.alias(name) for expr, name in zip(agg_exprs, _TOTAL_COLUMNS))
    )

    def build_rollup_key(pattern: Pattern) -> Column:
        cube = next(cube for cube in _CUBES if set(pattern) <= set(cube))
        return when(
            all_of(isnotnull(_code_column_name(feature)) for feature in cube),
            _pattern_key(pattern),
        )

    keys = posexplode(array(*map(build_rollup_key, _PATTERNS))).alias(
        "pattern_no", "key"
    )
    return (
        cube_totals.select(keys, *_TOTAL_COLUMNS)
        .filter(isnotnull("key"))
        .groupBy("pattern_no", "key")
        .agg(*(sum_or_zero(name).alias(name) for name in _TOTAL_COLUMNS))
    )


def score_patterns(
    trips: DataFrame, model: DataFrame, threshold: float = UNUSUAL_SCORE_THRESHOLD
) -> DataFrame:
    """Add ``score``, ``main_reason`` and ``is_unusual`` using a stored or materialized model.

    The score is in bits: it is 0 if no feature value is rarer than typical, and each additional
    bit halves the trip's likelihood. ``main_reason`` is the largest score component, or null when
    the score is 0. Unseen combinations get a high but finite score.
    """
    lookup = broadcast_if_small(model.drop("pattern_no"))
    joined = _encode_features(trips)
    for pattern in _PATTERNS:
        alias = _pattern_alias(pattern)
        joined = joined.join(
            lookup.alias(alias), _pattern_key(pattern) == col(f"{alias}.key"), "left"
        )

    training_size, entropy = _compute_model_stats(model)
    surprisals = {
        component: _categorical_surprisal(component, training_size, entropy)
        for component in _CATEGORICAL_FEATURES
    }
    surprisals["fare"] += _fare_level_surprisal()

    surprisal_columns = [f"_{component}_surprise" for component in surprisals]
    score = rint(sum(map(col, surprisal_columns)) * 1000) / 1000
    max_position = array_position(
        array(*surprisal_columns), greatest(*surprisal_columns)
    ).cast("int")
    return joined.withColumns(dict(zip(surprisal_columns, surprisals.values()))).select(
        *trips.columns,
        score.alias("score"),
        when(score > 0, element_at(lit(list(surprisals)), max_position)).alias(
            "main_reason"
        ),
        (score > threshold).alias("is_unusual"),
    )


def _pattern_alias(pattern: Pattern) -> str:
    return f"pattern_{_PATTERNS.index(pattern)}"


def _model_total(pattern: Pattern, total_column: str) -> Column:
    """Return the joined model total for a trip's pattern values, or 0 for unseen values."""
    return coalesce(f"{_pattern_alias(pattern)}.{total_column}", lit(0))


def _compute_model_stats(model: DataFrame) -> tuple[int, dict[Pattern, float]]:
    """Return the number of training trips and each pattern's entropy in bits."""
    n = col("trip_count")
    entropy = log2(F.sum(n)) - F.sum(n * log2(n)) / F.sum(n)
    pattern_stats = model.groupBy("pattern_no").agg(F.sum(n), entropy).collect()
    training_size = max((count for _, count, _ in pattern_stats), default=0)
    return training_size, {
        _PATTERNS[pattern_no]: bits for pattern_no, _, bits in pattern_stats
    }


def _categorical_surprisal(
    component: str, training_size: int, entropy: Mapping[Pattern, float]
) -> Column:
    """Return a component's surprisal minus its conditional entropy, in bits and floored at 0."""
    feature, contexts = _CATEGORICAL_FEATURES[component]
    # Unseen values get a pseudocount of 0.5.
    probability = 0.5 / _PRIOR_TRIPS
    for context in contexts:
        joint_count = _model_total((*context, feature), "trip_count")
        context_count = (
            _model_total(context, "trip_count") if context else training_size
        )
        probability = (joint_count + _PRIOR_TRIPS * probability) / (
            context_count + _PRIOR_TRIPS
        )
    conditional_entropy = entropy.get((*contexts[-1], feature), 0) - entropy.get(
        contexts[-1], 0
    )
    return greatest(-log2(probability) - conditional_entropy, lit(0.0))


def _fare_level_surprisal() -> Column:
    """Return a positive fare's surprisal in bits, relative to the typical fare for its context."""
    mean, variance = 0.0, 1.0
    for context in _FARE_CONTEXTS:
        count, total, sum_squares = (
            _model_total(context, name) for name in _TOTAL_COLUMNS[1:]
        )
        sum_squared_deviations = sum_squares - total * total / greatest(count, lit(1))
        mean = (total + _PRIOR_FARES * mean) / (count + _PRIOR_FARES)
        variance = (sum_squared_deviations + _PRIOR_FARES * variance) / (
            count + _PRIOR_FARES
        )
    # Fixed tariffs have zero variance, so apply a floor to keep a 1% deviation from scoring high.
    scaled_variance = _FARE_TAIL * greatest(variance, lit(0.01**2))
    surprisal = (
        (_FARE_TAIL + 1)
        / 2
        * log2(1 + F.pow(col("log_fare") - mean, 2) / scaled_variance)
    )
    return coalesce(surprisal, lit(0.0))
