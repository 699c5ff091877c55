"""Logistic regression models, fitted with MLlib, stored as a weight table and scored via a join."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    exp,
    lit,
    sort_array,
    stddev_pop,
    to_json,
)

from fragmill.operators.joins import lookup
from fragmill.runtime import materialize
from fragmill.sinks.table import StoredTable

# L2 (ridge) penalty per weight, expressed as a number of examples. It keeps weights finite under
# perfect separation and shrinks rare categories towards the intercept.
REGULARIZATION = 0.25

# Keeps predicted probabilities away from exactly 0 and 1.
MIN_PROBABILITY = 1e-6


@dataclass(frozen=True)
class LogisticModel:
    """Weights for named numeric features, and an `offsets` table for one categorical feature.

    Every category seen in training has an offset, including null. Unseen categories have none.
    """

    intercept: float
    weights: dict[str, float] = field(default_factory=dict)
    offsets: DataFrame | None = None

    def chance(
        self, features: Mapping[str, Column], offset: Column | float = 0.0
    ) -> Column:
        """Return the predicted probability in (0, 1), or null if a numeric feature is null."""
        log_odds = lit(self.intercept) + offset
        for name, weight in self.weights.items():
            log_odds += weight * features[name].cast("double")
        return MIN_PROBABILITY + (1 - 2 * MIN_PROBABILITY) / (1 + exp(-log_odds))

    def with_chance(
        self,
        df: DataFrame,
        output_col: str,
        features: Mapping[str, Column],
        category_col: str,
    ) -> DataFrame:
        """Add the predicted probability as `output_col`, applying each row's category offset."""
        if self.offsets is None:
            return df.withColumn(output_col, self.chance(features))
        offsets = self.offsets.select("name", "weight").toDF("_category", "_offset")
        keyed = df.withColumn("_category", _category_key(col(category_col)))
        probability = self.chance(features, coalesce("_offset", lit(0.0)))
        scored = lookup(keyed, offsets, ["_category"], "left").withColumn(
            output_col, probability
        )
        return scored.drop(*offsets.columns)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to `model_dir`, overwriting any existing model."""
        terms = _weights_to_df(spark, "intercept", {"": self.intercept})
        terms = terms.union(_weights_to_df(spark, "feature", self.weights))
        terms = terms if self.offsets is None else terms.union(self.offsets)
        StoredTable(spark, model_dir).replace(terms.coalesce(1))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> LogisticModel:
        """Load the latest model saved in `model_dir`."""
        terms = StoredTable(spark, model_dir).read()
        is_offset = col("kind") == "offset"
        *weights, intercept = sorted(terms.where(~is_offset).collect())
        return cls(
            intercept.weight,
            {w.name: w.weight for w in weights},
            terms.where(is_offset),
        )


def fit_logistic(
    examples: DataFrame,
    label_col: str,
    features: Mapping[str, Column],
    category_col: str | None = None,
) -> LogisticModel:
    """Fit a logistic regression that predicts the boolean column `label_col`.

    Identical examples are first aggregated into one weighted row, so each optimiser iteration scans
    only distinct rows. Categories use sparse one-hot encoding, so the cost of a scan does not
    depend on their cardinality.
    """
    category_key = _category_key(col(category_col) if category_col else lit("")).alias(
        "category"
    )
    feature_cols = [
        feature.cast("double").alias(name) for name, feature in features.items()
    ]
    weighted_examples = materialize(
        examples.groupBy(
            col(label_col).cast("double").alias("label"), category_key, *feature_cols
        ).count(),
        "examples",
    )
    n, n_positive, categories, *stddevs = weighted_examples.agg(
        F.sum("count"),
        F.sum(col("count") * col("label")),
        sort_array(collect_set("category")),
        *map(stddev_pop, features),
    ).first()
    n, n_positive = n or 0, n_positive or 0
    if n_positive in (0, n):
        return LogisticModel(math.log((n_positive + 1) / (n - n_positive + 1)))

    # MLlib's standardisation would also scale the one-hot columns, under-penalising rare categories.
    scales = {
        name: stddev or 1.0 for name, stddev in zip(features, stddevs, strict=True)
    }
    scaled = weighted_examples.withColumns(
        {name: col(name) / scale for name, scale in scales.items()}
    )
    indexer = StringIndexerModel.from_labels(categories, "category", "index", "keep")
    indexed = indexer.transform(scaled)
    encoder = OneHotEncoder(inputCol="index", outputCol="indicators").fit(indexed)
    assembler = VectorAssembler(
        inputCols=[*features, "indicators"], outputCol="features"
    )
    regression = LogisticRegression(
        weightCol="count", regParam=REGULARIZATION / n, standardization=False
    )
    fitted = regression.fit(assembler.transform(encoder.transform(indexed)))

    coefficients = fitted.coefficients.toArray().tolist()
    weights = {
        name: w / scales[name] for name, w in zip(features, coefficients, strict=False)
    }
    offsets = dict(zip(categories, coefficients[len(features) :], strict=True))
    if category_col is None:
        return LogisticModel(fitted.intercept + sum(offsets.values()), weights)
    offset_table = _weights_to_df(examples.sparkSession, "offset", offsets)
    return LogisticModel(fitted.intercept, weights, offset_table)


def _category_key(category: Column) -> Column:
    """Encode a category as a non-null string join key that is unique per value."""
    return to_json(array(category))


def _weights_to_df(
    spark: SparkSession, kind: str, weights: Mapping[str, float]
) -> DataFrame:
    names = pa.array(weights, pa.string())
    values = pa.array(weights.values(), pa.float64())
    columns = {"kind": pa.repeat(kind, len(weights)), "name": names, "weight": values}
    return spark.createDataFrame(pa.table(columns))
