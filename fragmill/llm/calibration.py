"""Calibrate per-group classification thresholds from labelled scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    struct,
    when,
)

# Candidate thresholds are integer percentages in this inclusive range.
LEAST_PERCENT, GREATEST_PERCENT = 5, 95

# Regularisation penalty, in errors per percentage point of deviation from the default threshold.
PRIOR_ERRORS_PER_PERCENT = 0.05


def calibrate_thresholds(
    scored_df: DataFrame, group_col: str, default: float, miss_cost: float = 1.0
) -> DataFrame:
    """Return the `threshold` on `score` that minimises errors against `label` for each group.

    A false negative costs `miss_cost` false positives. With little data the threshold stays at or
    near `default`, and ties go to the lower threshold. All rows are used, via a score histogram.
    """
    histogram = scored_df.groupBy(
        group_col, floor(100 * col("score")).alias("reached")
    ).agg(
        count_if("label").alias("positives"), count_if(~col("label")).alias("negatives")
    )
    percent = explode(sequence(lit(LEAST_PERCENT), lit(GREATEST_PERCENT)))
    is_flagged = col("reached") >= col("percent")
    error_cost = when(is_flagged, col("negatives")).otherwise(
        miss_cost * col("positives")
    )
    penalty = PRIOR_ERRORS_PER_PERCENT * F.abs(col("percent") - round(100 * default))
    costs = (
        histogram.withColumn("percent", percent)
        .groupBy(group_col, "percent")
        .agg((F.sum(error_cost) + penalty).alias("cost"))
    )
    best_percent = F.min(struct("cost", "percent"))["percent"]
    return costs.groupBy(group_col).agg((best_percent / 100).alias("threshold"))
