"""Sources and sinks shared by the streaming jobs.

Sources read a landing folder of Parquet files in arrival order (Spark's file
source takes files oldest first).  Sinks write every micro-batch to a folder
named after its batch id, replacing it if the batch is replayed after a
restart; together with the checkpoint that gives each batch's output exactly
once.  The current table is the newest version of each key: the latest
compacted snapshot plus the batches logged after it, so reading it does not
grow with the length of the stream once compaction runs.
"""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.sources import paths


def landing_stream(spark: SparkSession, landing: str, schema, files_per_trigger: int = 1) -> DataFrame:
    """A stream of the Parquet files under ``landing`` (a folder or glob), oldest first."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing))


def changelog_writer(out_dir: str):
    """foreachBatch function writing each batch to ``out_dir/batch_id=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
    return write


def run_to_end(writer, checkpoint: str, name: str) -> StreamingQuery:
    """Starts a stream that processes everything available now, then stops.

    The query name gets a unique suffix so runs in one session never clash."""
    query = (writer.option("checkpointLocation", checkpoint).queryName(f"{name}_{uuid.uuid4().hex[:8]}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _snapshots(spark: SparkSession, out_dir: str):
    """Batch ids of committed snapshots of a changelog, newest first."""
    listing = paths.read_parquet_or_none(spark, f"{out_dir}_snapshot")
    if listing is None:
        return []
    ids = sorted({int(m.group(1)) for m in (re.search(r"/upto=(\d+)/", f) for f in listing.inputFiles()) if m},
                 reverse=True)
    return [i for i in ids if paths.committed(spark, f"{out_dir}_snapshot/upto={i}")]


def _logged_rows(spark: SparkSession, out_dir: str, columns):
    """The newest committed snapshot plus the batches logged after it, or None."""
    snaps = _snapshots(spark, out_dir)
    log = paths.read_parquet_or_none(spark, out_dir)
    parts = []
    if snaps:
        parts.append(spark.read.parquet(f"{out_dir}_snapshot/upto={snaps[0]}")
                     .select(*columns, F.lit(snaps[0]).cast("long").alias("batch_id")))
    if log is not None:
        later = log.filter(F.col("batch_id") > F.lit(snaps[0])) if snaps else log
        parts.append(later.select(*columns, F.col("batch_id").cast("long")))
    if not parts:
        return None
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def latest_versions(spark: SparkSession, out_dir: str, keys, columns, schema) -> DataFrame:
    """The newest row per key."""
    rows = _logged_rows(spark, out_dir, columns)
    if rows is None:
        return spark.createDataFrame([], schema)
    row = F.struct(*[c for c in columns if c not in keys])
    newest = rows.groupBy(*keys).agg(F.max_by(row, F.col("batch_id")).alias("r"))
    return newest.select(*keys, "r.*").select(*columns)


def summed_partials(spark: SparkSession, out_dir: str, keys, columns, schema) -> DataFrame:
    """Per key the sums over all batches, for logs whose batches hold partial sums."""
    rows = _logged_rows(spark, out_dir, columns)
    if rows is None:
        return spark.createDataFrame([], schema)
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in columns if c not in keys]).select(*columns)


def compact(spark: SparkSession, out_dir: str, keys, columns, schema, merge=latest_versions) -> None:
    """Folds the changelog into a snapshot named after its newest batch.

    ``merge`` tells how the rows of a key combine.

    Readers keep using the previous snapshot until the new one has committed,
    and the changelog itself is left in place, so a stop at any point loses
    nothing."""
    log = paths.read_parquet_or_none(spark, out_dir)
    if log is None:
        return
    upto = log.agg(F.max("batch_id")).first()[0]
    snaps = _snapshots(spark, out_dir)
    if snaps and snaps[0] >= upto:
        return
    current = merge(spark, out_dir, keys, columns, schema)
    current.write.mode("overwrite").parquet(f"{out_dir}_snapshot/upto={upto}")
