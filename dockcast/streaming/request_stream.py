"""Forecast requests scored as they arrive, with a saved model loaded once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dockcast.model import forecaster as fc
from dockcast.plans.forecasting import score_requests
from dockcast.streaming.tables import batch_folder, read_batches

REQUEST_SCHEMA = (
    "request_id BIGINT, station_id STRING, hour INT, dayofweek INT, month INT, weekend INT, "
    "num_docks_available INT, lag_1 DOUBLE, lag_2 DOUBLE, lag_3 DOUBLE, requested_at TIMESTAMP_NTZ"
)
ANSWER_SCHEMA = "request_id BIGINT, station_id STRING, status STRING, prediction DOUBLE"


def request_file_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Requests from the Parquet files arriving in ``landing``, oldest file first."""
    return (
        spark.readStream.schema(REQUEST_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def run_request_scoring(stream: DataFrame, model_path: str, out: str, checkpoint: str) -> StreamingQuery:
    """Scores every micro-batch of requests; one answer per request, exactly once."""
    model = fc.load_model(model_path)

    def each_batch(df: DataFrame, batch_id: int) -> None:
        score_requests(model, df).write.mode("overwrite").parquet(batch_folder(out, "answers", batch_id))

    return (
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def answers(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, "answers", ANSWER_SCHEMA)
