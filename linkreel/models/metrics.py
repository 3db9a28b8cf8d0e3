"""Log held-out evaluation metrics and store them alongside the model."""

import logging
from typing import Any

from pyspark.sql import SparkSession

from linkreel.sources import files

logger = logging.getLogger(__name__)


def save_metrics(spark: SparkSession, model_path: str, metrics: dict[str, Any]) -> None:
    """Log the metrics and write them to the model directory."""
    logger.info("Model at %s: %s", model_path, metrics)
    files.create_json(spark, f"{model_path}/metrics.json", metrics)


def read_metrics(spark: SparkSession, model_path: str) -> dict[str, Any]:
    """Read the metrics saved with a model."""
    return files.read_json(spark, f"{model_path}/metrics.json")
