"""Scoring requests as they arrive.

Validation and scoring are stateless projections; the active model is checked
and read once when the stream starts.  Each micro-batch writes its predictions
and rejects under its batch id, replacing them on a replay, so every request
is scored exactly once across restarts.  Keyed requests get a probability
rounded to four decimals and class z > 0; plain requests the unrounded
probability and class p >= 0.5.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.operators import scoring
from ledgerlens.sources import paths
from ledgerlens.streaming import common

COLUMNS = ("request_id", "variant", "customer_id", "probability", "prediction")


def scored_requests(stream: DataFrame, weights: dict) -> DataFrame:
    checked = scoring.validate_requests(stream)
    z = scoring.linear_score(weights)
    p = scoring.probability(F.col("_z"))
    keyed = F.col("variant") == "keyed"
    return (checked.withColumn("_z", F.when(F.col("valid"), z))
            .select("request_id", "variant", "valid", "reason",
                    F.when(keyed, F.col("customer_id")).alias("customer_id"),
                    F.when(keyed, scoring.round4_half_even(p)).otherwise(p).alias("probability"),
                    F.when(keyed, (F.col("_z") > 0).cast("int"))
                    .otherwise((p >= 0.5).cast("int")).alias("prediction")))


def _writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            (batch.filter(F.col("valid")).select(*COLUMNS)
             .write.mode("overwrite").parquet(f"{out_dir}/predictions/batch_id={batch_id}"))
            (batch.filter(~F.col("valid")).select("request_id", "variant", "reason")
             .write.mode("overwrite").parquet(f"{out_dir}/rejects/batch_id={batch_id}"))
        finally:
            batch.unpersist()
    return write


def run(spark: SparkSession, stream: DataFrame, coefficients: DataFrame, state_dir: str) -> DataFrame:
    weights = scoring.active_model(coefficients)
    writer = scored_requests(stream, weights).writeStream.outputMode("append").foreachBatch(_writer(state_dir))
    common.run_to_end(writer, f"{state_dir}/checkpoint", "score_requests")
    return predictions(spark, state_dir)


def predictions(spark: SparkSession, state_dir: str) -> DataFrame:
    schema = "request_id bigint, variant string, customer_id string, probability double, prediction int"
    written = paths.read_parquet_or_none(spark, f"{state_dir}/predictions")
    return written.select(*COLUMNS) if written is not None else spark.createDataFrame([], schema)
