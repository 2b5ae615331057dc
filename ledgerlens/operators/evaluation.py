"""Model quality against recorded outcomes: AUC, log-loss, accuracy, calibration."""

from pyspark.sql import DataFrame, functions as F

from ledgerlens.operators.ordering import with_prefix_totals


def evaluate(scored: DataFrame, p_col: str = "p", label_col: str = "label", pred_col: str = "prediction",
             z_col: str = "z") -> DataFrame:
    """One row: customers, positives, AUC (ties count one half), log-loss, accuracy.

    AUC is computed from the distinct probabilities: each distinct value's
    positives are credited with the negatives ranked below it plus half of the
    negatives tied with it.  The running count of negatives is a distributed
    prefix sum, so no step sorts all customers in one task.  The log-loss comes
    from the linear score, because a probability may round to 0 or 1."""
    y = F.col(label_col)
    z = F.col(z_col)
    per_value = scored.groupBy(p_col).agg(
        F.sum(y).cast("bigint").alias("pos"), F.sum(F.lit(1) - y).cast("bigint").alias("neg"))
    ranked = with_prefix_totals(per_value, [p_col], ["neg"])
    auc_num = ranked.agg(F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") * 0.5)).alias("num"))
    metrics = scored.agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(y).cast("bigint").alias("positives"),
        F.avg(F.greatest(z, F.lit(0.0)) - y * z + F.log1p(F.exp(-F.abs(z)))).alias("log_loss"),
        F.avg((F.col(pred_col) == y).cast("double")).alias("accuracy"))
    neg = F.col("customers") - F.col("positives")
    return metrics.select(
        "customers", F.coalesce(F.col("positives"), F.lit(0).cast("bigint")).alias("positives"),
        F.when((F.col("positives") > 0) & (neg > 0),
               auc_num.scalar() / (F.col("positives").cast("double") * neg.cast("double"))).alias("auc"),
        "log_loss", "accuracy")


def calibration_deciles(scored: DataFrame, p_col: str = "p", label_col: str = "label",
                        key_col: str = "customer_id", bands: int = 10) -> DataFrame:
    """Equal-count probability bands: rank r by (p, key) ascending, band = floor(bands r / n) + 1."""
    ranked = with_prefix_totals(scored.withColumn("_one", F.lit(1).cast("bigint")), [p_col, key_col], ["_one"])
    n = scored.agg(F.count(F.lit(1))).scalar()
    band = (F.floor(F.col("_one_before") * bands / n) + 1).cast("int")
    return ranked.withColumn("decile", band).groupBy("decile").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(p_col).alias("mean_probability"),
        F.avg(F.col(label_col).cast("double")).alias("default_rate"),
        F.min(p_col).alias("min_probability"),
        F.max(p_col).alias("max_probability"))
