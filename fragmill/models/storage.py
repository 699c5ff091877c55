"""Persistence for small models, stored as JSON parameters in a single-row table."""

from __future__ import annotations

import json
from dataclasses import asdict
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from fragmill.sinks.table import StoredTable


def save_parameters(spark: SparkSession, model: Any, model_dir: str) -> None:
    """Save the fields of the dataclass `model`. Readers see the old model until the write commits."""
    parameters = lit(json.dumps(asdict(model))).alias("parameters")
    StoredTable(spark, model_dir).replace(
        spark.range(1, numPartitions=1).select(parameters)
    )


def load_parameters(spark: SparkSession, model_dir: str) -> dict[str, Any]:
    """Load the fields most recently written by `save_parameters`."""
    return json.loads(StoredTable(spark, model_dir).read().first().parameters)
