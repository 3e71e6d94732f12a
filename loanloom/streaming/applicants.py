"""Streaming job that scores incoming loan applications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from loanloom.scoring.model import DefaultModel, score_applications
from loanloom.streaming.job import StreamJob

SCORE_SCHEMA = (
    "application_id bigint, submitted_at timestamp_ntz, unseen_level boolean, "
    "default_probability double"
)


class ApplicantScoringJob(StreamJob):
    """Writes one score per application, using the model version pinned on the job's first run.

    Deduplication state holds every application id seen; the file sink commits each batch once.
    """

    def __init__(self, spark: SparkSession, folder: str, model_path: str):
        super().__init__(spark, folder)
        # Pin a copy of the model so that retraining between runs does not affect scores.
        DefaultModel.load(spark, model_path).save(
            spark, f"{folder}/pinned_model", version="first"
        )
        self.model = DefaultModel.load(spark, f"{folder}/pinned_model")
        self.path = f"{folder}/applicant_scores"

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        scores_df = score_applications(stream_df, self.model)
        return scores_df.writeStream.format("parquet").option("path", self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(SCORE_SCHEMA).parquet(self.path)
