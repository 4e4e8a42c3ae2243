"""Recommending jobs for candidate profiles as they arrive, against a published cluster model.

Each profile is scored once, on its own: Spark's checkpointed state remembers which ids have arrived, and each
micro-batch writes its recommendations to a folder of its own. A batch that is replayed
after a stop writes the same rows to the same folder, so nothing is lost or repeated and rows once written never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from jobpulse.operators import recommend as R
from jobpulse.sources.model_files import read_model

PROFILE_SCHEMA = "profile_id bigint, user_id bigint, submitted_at timestamp, skills array<struct<name: string, value: int>>"


def read_profiles(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the profiles in Parquet files that are in ``path`` or land there."""
    reader = spark.readStream.schema(PROFILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_recommendations(
    profiles: DataFrame,
    vocabulary: DataFrame,
    dimensions: int,
    names: DataFrame,
    model_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    n: int = 5,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append up to ``n`` recommendations for each arriving profile to the table ``out_dir``.

    ``names`` has ``job_id, job_name``. Profiles without a usable vector give no row.
    """
    centres, assignments = read_model(profiles.sparkSession, model_dir)

    def score(batch: DataFrame, batch_id: int) -> None:
        vectors = R.vectorize_profiles(batch, vocabulary, dimensions)
        R.recommend_jobs(vectors, centres, assignments, names, n).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    once = profiles.dropDuplicates(["profile_id"]).select("profile_id", "skills")
    writer = once.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(score)
    return writer.trigger(**(trigger or {"processingTime": "3 seconds"})).start()
