"""Storage for a modelling job's model, output tables and evaluation metrics."""

import json
import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tillbook.sources import files
from tillbook.sources.scratch import new_output_path

logger = logging.getLogger(__name__)


class RunOutputs:
    """Output folder for a single job run. Defaults to a new path in the shared scratch space."""

    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        self._spark = spark
        self._job = job
        self.folder = folder or new_output_path(spark, job)

    def save_model(self, model: PipelineModel) -> PipelineModel:
        """Save the model and return the reloaded copy, so that scoring matches later runs."""
        model.save(f"{self.folder}/model")
        return PipelineModel.load(f"{self.folder}/model")

    def save_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write the DataFrame as Parquet and read it back."""
        df.write.parquet(f"{self.folder}/{name}")
        return self._spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def report_quality(self, **metrics: float | None) -> None:
        """Log the figures and keep them in ``quality.json``."""
        logger.info("%s: %s", self._job, metrics)
        files.write_text_atomically(
            self._spark, f"{self.folder}/quality.json", json.dumps(metrics)
        )
