"""Feature statistics, pooled across all tickers.

Each function aggregates all features in a single pass, then unpivots the small result into one row
per feature.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    hypot,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from barsmith.functions.dates import utc_month
from barsmith.operators.features import FEATURES

DISCRETE_FEATURES = ("price_above_ma20", "weekday", "day_of_month")
CONTINUOUS_FEATURES = tuple(name for name in FEATURES if name not in DISCRETE_FEATURES)

# The relative rank error of an approximate percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def drift(features: DataFrame, baseline_end: date) -> DataFrame:
    """Measure monthly drift in feature means against the months before ``baseline_end``.

    ``shift`` is the difference from the baseline mean, in baseline standard deviations.
    """
    month = utc_month("timestamp")
    moments = _aggregate_per_feature(
        FEATURES, lambda name: {"month_mean": avg(name), "month_std": stddev_samp(name)}
    )
    # All baseline rows form a single group with a null month.
    period_stats = (
        features.groupBy(when(month >= baseline_end, month).alias("month_start"))
        .agg(count("*").alias("n_rows"), moments)
        .select("month_start", "n_rows", inline("per_feature"))
    )

    def get_baseline_stat(name: str) -> Column:
        baseline_value = when(isnull("month_start"), col(name))
        return F.max(baseline_value).over(Window.partitionBy("feature"))

    with_baseline = period_stats.select(
        "month_start",
        "feature",
        "n_rows",
        "month_mean",
        "month_std",
        get_baseline_stat("month_mean").alias("baseline_mean"),
        get_baseline_stat("month_std").alias("baseline_std"),
    )
    shift = try_divide(col("month_mean") - col("baseline_mean"), "baseline_std")
    return with_baseline.where(isnotnull("month_start")).withColumn("shift", shift)


def target_profile(labelled: DataFrame) -> DataFrame:
    """Return each feature's mean per target class and its correlation with the target.

    The target is binary, so the point-biserial correlation can be computed from each class's size,
    mean and variance.
    """
    class_stats = labelled.groupBy("target").agg(
        count("*").alias("n_rows"),
        *[avg(name).alias(f"{name}_mean") for name in FEATURES],
        *[var_pop(name).alias(f"{name}_variance") for name in FEATURES],
        *[F.max(name).alias(f"{name}_max") for name in FEATURES],
    )

    def get_class_stat(target: int, value: Column) -> Column:
        return F.max(when(col("target") == target, value))

    n_up, n_down = (
        coalesce(get_class_stat(target, col("n_rows")), lit(0)) for target in (1, 0)
    )

    def build_stats(name: str) -> dict[str, Column]:
        # Use the max for a constant feature: rounding error would make the class means differ.
        variance = col(f"{name}_variance")
        mean = when(variance == 0, col(f"{name}_max")).otherwise(col(f"{name}_mean"))
        return {
            "n_up": n_up,
            "n_down": n_down,
            "mean_up": get_class_stat(1, mean),
            "mean_down": get_class_stat(0, mean),
            "within": F.sum(variance * col("n_rows")),
        }

    profile = class_stats.agg(_aggregate_per_feature(FEATURES, build_stats)).select(
        inline("per_feature")
    )
    scaled_diff = expr(
        "(mean_up - mean_down) * sqrt(try_divide(n_up, n_up + n_down) * n_down)"
    )
    correlation = try_divide(scaled_diff, hypot(scaled_diff, sqrt("within")))
    return profile.withColumn("correlation", correlation).drop("within")


def approx_percentiles(features: DataFrame) -> DataFrame:
    """Return approximate percentiles 1 to 99 of each continuous feature."""
    quantiles = lit([percent / 100 for percent in range(1, 100)])
    sketches = _aggregate_per_feature(
        CONTINUOUS_FEATURES,
        lambda name: {
            "estimates": percentile_approx(name, quantiles, QUANTILE_ACCURACY)
        },
    )
    return (
        features.agg(sketches)
        .select(inline("per_feature"))
        .select("feature", posexplode("estimates").alias("i", "estimate"))
        .select("feature", (col("i") + 1).alias("percentile"), "estimate")
    )


def _aggregate_per_feature(
    feature_names: Sequence[str], build_stats: Callable[[str], dict[str, Column]]
) -> Column:
    """Build the ``per_feature`` aggregate: an array of structs of feature name and statistics."""
    structs = [
        struct(
            lit(name).alias("feature"),
            *[value.alias(stat_name) for stat_name, value in build_stats(name).items()],
        )
        for name in feature_names
    ]
    return array(*structs).alias("per_feature")
