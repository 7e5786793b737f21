"""Score raw quotes for anomalies relative to their symbol, and rank them for review.

Each quote has three features: the deviation of its close from neighbouring closes, its high-low
range and its volume. Features are standardized per symbol with the median and interquartile range,
which are robust to outliers. The anomaly score is the Euclidean norm of the three z-scores.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.frames import array_median, neighbor_values
from tickloom.functions.prices import is_valid_price, log_return
from tickloom.operators.quotes import count_rows_per_symbol, with_event_time
from tickloom.operators.series import Series
from tickloom.operators.skew import attach
from tickloom.schemas import BAR_VALUE_COLUMNS, PRICE_COLUMNS, QUOTE_COLUMNS
from tickloom.sources.scratch import materialize

# Lower bound on each feature's spread, so that near-constant symbols don't get inflated z-scores.
MIN_SPREADS = {"move": 0.001, "range": 0.001, "volume": 0.5}
# Interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349
# Fallback z-score for a feature that cannot be computed because its inputs are missing or invalid.
INVALID_Z_SCORE = 25.0
NEIGHBOURS = 2

_QUOTE_COLUMNS = (*QUOTE_COLUMNS, "event_time", "copies")


def score_quote_anomalies(raw_df: DataFrame) -> DataFrame:
    """Return one row per distinct quote with its z-scores, ``score``, ``main_cause`` and ``review_rank``."""
    features_df = materialize(_compute_anomaly_features(raw_df))
    quartiles = (
        F.percentile_approx(f"{name}_measure", [0.25, 0.5, 0.75], 1000).alias(
            f"{name}_normal"
        )
        for name in MIN_SPREADS
    )
    quartiles_df = features_df.groupBy("symbol").agg(*quartiles)

    def z_score(name: str) -> Column:
        q1, median, q3 = (F.col(f"{name}_normal")[index] for index in range(3))
        spread = F.greatest((q3 - q1) / IQR_PER_STDDEV, F.lit(MIN_SPREADS[name]))
        return (F.col(f"{name}_measure") - median) / spread

    z_scores = {f"{name}_z": z_score(name) for name in MIN_SPREADS}
    abs_z_scores = {
        name: F.coalesce(F.abs(f"{name}_z"), F.lit(INVALID_Z_SCORE))
        for name in MIN_SPREADS
    }
    causes = (
        F.struct(
            abs_z.alias("size"),
            F.when(F.col(f"{name}_z").isNull(), f"invalid_{name}")
            .otherwise(name)
            .alias("cause"),
        )
        for name, abs_z in abs_z_scores.items()
    )
    scored_df = (
        attach(features_df, quartiles_df, ["symbol"])
        .withColumns(z_scores)
        .select(
            *_QUOTE_COLUMNS,
            *z_scores,
            F.sqrt(sum(abs_z * abs_z for abs_z in abs_z_scores.values())).alias(
                "score"
            ),
            F.greatest(*causes)["cause"].alias("main_cause"),
        )
    )
    queue_df = scored_df.withColumns({"queue": F.lit(0), "calm": -F.col("score")})
    queue_series = Series.of(
        queue_df,
        ["queue"],
        ["calm", *QUOTE_COLUMNS],
        sizes=features_df.groupBy(F.lit(0).alias("queue")).count(),
    )
    return (
        queue_series.with_place()
        .rows()
        .select(*scored_df.columns, (F.col("place") + 1).alias("review_rank"))
    )


def _compute_anomaly_features(raw_df: DataFrame) -> DataFrame:
    """Deduplicate quotes and add the three features, each null where it cannot be computed."""

    def deduplicate_quotes(df: DataFrame) -> DataFrame:
        return with_event_time(
            df.groupBy(*QUOTE_COLUMNS).agg(F.count("*").alias("copies"))
        )

    has_symbol_and_time = F.col("symbol").isNotNull() & F.col("event_time").isNotNull()
    valid_close = F.when(
        is_valid_price("close_price") & has_symbol_and_time, F.col("close_price")
    )

    def collect_nearby_closes(window: WindowSpec) -> dict[str, Column]:
        return {"nearby": neighbor_values(window, valid_close, NEIGHBOURS, NEIGHBOURS)}

    sort_columns = ["event_time", *BAR_VALUE_COLUMNS, "record_time"]
    series = Series.of(
        raw_df.select(*QUOTE_COLUMNS),
        ["symbol"],
        sort_columns,
        sizes=count_rows_per_symbol(raw_df),
        dedupe=deduplicate_quotes,
    )
    windowed_df = series.with_frames(
        collect_nearby_closes, before=NEIGHBOURS, after=NEIGHBOURS
    ).rows()
    high = F.col("high_price")
    low = F.col("low_price")
    volume = F.col("volume")
    return windowed_df.select(
        *_QUOTE_COLUMNS,
        log_return(valid_close, array_median(F.col("nearby"))).alias("move_measure"),
        F.when(
            is_valid_price(*PRICE_COLUMNS) & (high >= low), log_return(high, low)
        ).alias("range_measure"),
        F.when(volume >= 0, F.log1p(volume)).alias("volume_measure"),
    )
