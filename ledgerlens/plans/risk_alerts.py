"""Alerts for customers whom incoming transactions turn into likely defaulters.

Transactions are applied by arrival day.  A day's commit holds one row per
customer with transactions that arrived on it: the totals up to the end of that
day, the score, and whether it is an alert.  State and alerts thus appear in one
write, so a stop neither loses nor repeats an alert.  Every so many days the
latest row of each customer is copied to a snapshot, and a later run reads only
the snapshot and the days after it.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerlens.functions import amounts
from ledgerlens.operators import features, scoring
from ledgerlens.plans.incremental import day_folder, newest_committed_day
from ledgerlens.schemas import FLAG_INPUTS
from ledgerlens.sources import sinks

SUMS = ("txn_count", "n_amounts", "total", "total_debit", "total_credit")
STATE = "customer_id string, " + ", ".join(
    [f"{c} {'bigint' if c in SUMS[:2] else 'double'}" for c in SUMS] + [f"{f} int" for f in FLAG_INPUTS]
    + ["probability double", "prediction int"])
DAY_ROWS = STATE + ", previous_probability double, alert boolean"
#: Days that may follow a snapshot before a new one is written.
SNAPSHOT_AFTER = 30


def daily_totals(txns: DataFrame) -> DataFrame:
    """What the model inputs are made of, per customer and arrival day."""
    debit, credit = amounts.signed_totals(F.col("_amount"))
    return (features.prepared_baseline(txns, keep=("received_at",))
            .groupBy("customer_id", F.to_date("received_at").alias("day")).agg(
                F.count("transaction_id").alias("txn_count"), F.count("_amount").alias("n_amounts"),
                F.coalesce(F.sum("_amount"), F.lit(0.0)).alias("total"), debit.alias("total_debit"), credit.alias("total_credit"),
                *features.baseline_flag_aggs(F.col("_spaced"))))


def scored_days(days: DataFrame, state: DataFrame, weights: dict) -> DataFrame:
    """The state of every customer at the end of each of their days, with its score and whether that is an alert.

    ``state`` holds the latest row of the customers known before, with its day.
    A customer has one row per day, so a very active one is no large group."""
    rows = state.withColumn("_known", F.lit(True)).unionByName(days.withColumn("_known", F.lit(False)), allowMissingColumns=True)
    by_day = Window.partitionBy("customer_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = rows.select("customer_id", "day", "_known", "probability", "prediction", *[F.sum(c).over(so_far).alias(c) for c in SUMS],
                          *[F.max(f).over(so_far).alias(f) for f in FLAG_INPUTS])
    scored = (running.withColumn("avg_amount", amounts.mean_amount(F.col("total"), F.col("n_amounts")))
              .withColumn("_z", scoring.linear_score(weights))
              # What was decided earlier stands, also if another model was active then.
              .withColumn("probability", F.coalesce("probability", scoring.probability(F.col("_z"))))
              .withColumn("prediction", F.coalesce("prediction", (F.col("_z") > 0).cast("int"))))
    # A customer once scored is scored on every later day, so the day before is the previous scored one.
    before = F.coalesce(F.lag("prediction").over(by_day), F.lit(0))
    return scored.withColumns({
        "previous_probability": F.lag("probability").over(by_day),
        "alert": F.coalesce((F.col("prediction") == 1) & (before == 0), F.lit(False)),
    }).filter("NOT _known").select("day", *_names(DAY_ROWS))


def _names(schema: str) -> list:
    return [c.split()[0] for c in schema.split(", ")]


def _committed_rows(spark: SparkSession, state_dir: str, last) -> DataFrame:
    """Rows of all days up to ``last``; later ones belong to a write that was stopped."""
    return spark.read.schema(f"{DAY_ROWS}, day date").parquet(f"{state_dir}/state").filter(F.col("day") <= F.lit(last))


def latest_state(spark: SparkSession, state_dir: str, last) -> DataFrame:
    """The latest row of every customer as of the committed day ``last`` (None: no customers), with its day."""
    schema = f"{STATE}, day date"
    if last is None:
        return spark.createDataFrame([], schema)
    rows = _committed_rows(spark, state_dir, last).select(*_names(schema))
    copied = newest_committed_day(spark, f"{state_dir}/snapshots")
    if copied is not None:
        snapshot = spark.read.schema(schema).parquet(day_folder(f"{state_dir}/snapshots", copied))
        rows = rows.filter(F.col("day") > F.lit(copied)).unionByName(snapshot)
    return rows.groupBy("customer_id").agg(F.max_by(F.struct(*_names(schema)[1:]), "day").alias("r")).select("customer_id", "r.*")


def raise_alerts(spark: SparkSession, txns: DataFrame, coefficients: DataFrame, state_dir: str, until=None,
                 snapshot_after: int = SNAPSHOT_AFTER) -> DataFrame:
    """Applies every arrival day after the newest committed one, in order, one commit per day; returns all alerts so far.

    An alert is a day on which a customer is scored as a defaulter and was not on
    the scored day before, or had none.  Customers without any amount are not
    scored.  Rows that land after their arrival day was committed are not
    applied.  ``until`` stops after that day."""
    weights = scoring.active_model(coefficients)
    last = newest_committed_day(spark, state_dir)
    arrived = F.to_date("received_at")
    new = txns.filter(F.col("customer_id").isNotNull())
    if last is not None:
        new = new.filter(arrived > F.lit(last))
    if until is not None:
        new = new.filter(arrived <= F.lit(until))
    # One date per arrival day.
    pending = [r.day for r in new.select(arrived.alias("day")).distinct().orderBy("day").collect() if r.day]
    if pending:
        incoming = f"{state_dir}/incoming/{uuid.uuid4().hex}"
        days = scored_days(daily_totals(new), latest_state(spark, state_dir, last), weights)
        # By ranges of days, so that a day is a few files, and a large day more than one.
        sinks.write_parquet(days.repartitionByRange("day", "customer_id"), incoming, partition_by=["day"])
        stored = spark.read.schema(f"{DAY_ROWS}, day date").parquet(incoming)
        for last in pending:
            sinks.write_parquet(stored.filter(F.col("day") == F.lit(last)).drop("day"), day_folder(state_dir, last))
        copied = newest_committed_day(spark, f"{state_dir}/snapshots")
        if copied is None or (last - copied).days >= snapshot_after:
            sinks.write_parquet(latest_state(spark, state_dir, last), day_folder(f"{state_dir}/snapshots", last))
    if last is None:
        return spark.createDataFrame([], "customer_id string, day date, probability double, previous_probability double")
    return _committed_rows(spark, state_dir, last).filter("alert").select(
        "customer_id", "day", *[scoring.round4_half_even(F.col(c)).alias(c) for c in ("probability", "previous_probability")])


# DuckDB statement of the alerts, over views ``bank_txns`` and ``model_coefficients``.
DEFAULT_RISK_ALERTS_SQL = f"""
WITH t AS (SELECT customer_id, transaction_id, CAST(received_at AS DATE) AS day, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a,
                  ' ' || {features.text.SQL_TEXT_SPACED} || ' ' AS s FROM bank_txns WHERE customer_id IS NOT NULL),
     d AS (SELECT customer_id, day, count(transaction_id) AS n, count(a) AS c, sum(a) AS total, sum(a) FILTER (WHERE a < 0) AS debit,
                  sum(a) FILTER (WHERE a > 0) AS credit,
                  {", ".join(f"max(CAST(contains(s, ' {w} ') AS INTEGER)) AS {n}" for n, w in features.text.BASELINE_KEYWORDS.items())}
           FROM t GROUP BY 1, 2),
     i AS (SELECT customer_id, day, sum(n) OVER w AS txn_count, coalesce(sum(debit) OVER w, 0.0) AS total_debit,
                  coalesce(sum(credit) OVER w, 0.0) AS total_credit, sum(total) OVER w / nullif(sum(c) OVER w, 0) AS avg_amount,
                  {", ".join(f"max({n}) OVER w AS {n}" for n in features.text.BASELINE_KEYWORDS)}
           FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY day)),
     z AS (SELECT customer_id, day, {scoring.SQL_LINEAR_SCORE} AS z FROM i WHERE avg_amount IS NOT NULL),
     p AS (SELECT *, lag(z) OVER (PARTITION BY customer_id ORDER BY day) AS before FROM z)
SELECT customer_id, day, round_even((1.0 / (1.0 + exp(-z))) * 10000.0, 0) / 10000.0 AS probability,
       round_even((1.0 / (1.0 + exp(-before))) * 10000.0, 0) / 10000.0 AS previous_probability
FROM p WHERE z > 0 AND (before IS NULL OR before <= 0)
"""
