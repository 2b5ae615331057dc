"""Whether all words of customers' descriptions predict defaults better than the five keywords.

The keyword model is a logistic regression on the nine model inputs.  The
vocabulary model has one input more: the mean evidence of the customer's words,
where the evidence of a word is how far the default rate of the customers with it
lies from that of all, in log-odds.  Every word counts, and a rare one little,
because its rate is drawn towards the common one.  Words stay in distributed
tables, so the vocabulary may grow with the data; only ten or eleven weights are
fitted and returned to the driver.

A training customer's evidence comes from the other folds of the training
customers.  Otherwise words would carry the customer's own label into the fit.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerlens.operators import scoring, training, words
from ledgerlens.plans.retraining import examples_by_time, log_loss
from ledgerlens.schemas import LABEL, MODEL_INPUTS
from ledgerlens.sources import sinks

FOLDS = 5
EVIDENCE = "word_evidence"
#: Customers at the common default rate that are added to those of every word.
PRIOR_CUSTOMERS = 10.0
#: A word in at least one of so many (customer, word) rows is joined by broadcast; there cannot be more such words than this.
COMMON_WORDS = 1000


def _evidence(customers: Column, defaults: Column, rate: Column) -> Column:
    """Log-odds of the default rate among a word's customers, minus those of ``rate``."""
    positive = defaults + PRIOR_CUSTOMERS * rate
    negative = customers - defaults + PRIOR_CUSTOMERS * (F.lit(1.0) - rate)
    return F.log(positive / negative) - F.log(rate / (F.lit(1.0) - rate))


def _rates(examples: DataFrame) -> Column:
    """Array of the training customers' default rates without each fold, and without none in the last place."""
    folds = {r.fold: (r.n, r.defaults) for r in examples.filter(F.col("fold") < FOLDS).groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("defaults")).collect()}
    n, defaults = (sum(f[i] for f in folds.values()) for i in (0, 1))
    left_out = [folds.get(k, (0, 0)) for k in range(FOLDS)] + [(0, 0)]
    # One customer of each kind is added, so that a rate is never 0 or 1.
    return F.array(*[F.lit((defaults - d + 1.0) / (n - m + 2.0)) for m, d in left_out])


def word_table(pairs: DataFrame) -> DataFrame:
    """Per word: ``rows`` (customers with it), training ``customers``, their ``defaults``, and both again by fold."""
    def by_fold(value):
        return F.array(*[F.coalesce(F.sum(F.when(F.col("fold") == k, value)), F.lit(0)) for k in range(FOLDS)], F.lit(0))

    learnt = F.col("fold") < FOLDS
    return pairs.groupBy("word").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(learnt).alias("customers"),
        F.coalesce(F.sum(F.when(learnt, F.col(LABEL))), F.lit(0)).alias("defaults"),
        by_fold(F.lit(1)).alias("fold_customers"), by_fold(F.col(LABEL)).alias("fold_defaults"))


def word_evidence(pairs: DataFrame, vocabulary: DataFrame, rates: Column, n_pairs: int) -> DataFrame:
    """Mean evidence of each customer's words, learnt without the customer's own fold.

    The few words that many customers have are joined by broadcast, so no word
    of the shuffled join holds more than a thousandth of the rows."""
    common = F.col("rows") * COMMON_WORDS >= F.lit(n_pairs)
    frequent = F.broadcast(vocabulary.filter(common))
    known = pairs.join(frequent, "word").unionByName(
        pairs.join(frequent.select("word"), "word", "left_anti").join(vocabulary.filter(~common), "word"))
    fold = F.col("fold")
    found = _evidence(F.col("customers") - F.col("fold_customers")[fold], F.col("defaults") - F.col("fold_defaults")[fold], rates[fold])
    return known.groupBy("customer_id").agg(F.avg(found).alias(EVIDENCE))


def compare_vocabulary(spark: SparkSession, txns: DataFrame, outcomes: DataFrame, folder: str) -> DataFrame:
    """Trains both models on the older outcomes and returns every example with both default probabilities.

    The newest fifth is held out of everything that is learnt.  Probabilities of
    training customers use evidence from the other folds.  The vocabulary model
    is written to ``folder``/vocabulary_model (``terms`` and ``words``), the
    held-out losses of both to ``folder``/comparisons."""
    run = uuid.uuid4().hex[:12]

    def stored(df, name):
        path = f"{folder}/{name}/{run}"
        sinks.write_parquet(df, path)
        return spark.read.schema(df.schema).parquet(path)

    fold = F.when(F.col("held_out"), FOLDS).otherwise(F.pmod(F.xxhash64("customer_id"), F.lit(FOLDS)).cast("int"))
    examples = examples_by_time(txns, outcomes, f"{folder}/examples/{run}").withColumn("fold", fold)
    shown = ["customer_id", LABEL, "held_out"]
    probabilities = ["keyword_probability", "vocabulary_probability"]
    if examples.isEmpty():
        return examples.select(*shown, *[F.lit(None).cast("double").alias(p) for p in probabilities])
    pairs = stored(words.customer_words(txns).select("customer_id", "word")
                   .join(examples.select("customer_id", LABEL, "fold"), "customer_id"), "customer_words")
    vocabulary, rates = stored(word_table(pairs), "word_counts"), _rates(examples)
    evidence = word_evidence(pairs, vocabulary, rates, pairs.count())
    examples = stored(examples.join(evidence, "customer_id", "left").fillna(0.0, [EVIDENCE]), "inputs")

    older, inputs = examples.filter("NOT held_out"), (*MODEL_INPUTS, EVIDENCE)
    by_keywords = training.fit_logistic(older, LABEL)
    by_vocabulary = training.fit_logistic(older, LABEL, inputs=inputs)
    stored(training.coefficients_frame(spark, by_vocabulary), "vocabulary_model/terms")
    stored(vocabulary.select("word", "customers", _evidence(F.col("customers"), F.col("defaults"), rates[FOLDS]).alias("evidence")),
           "vocabulary_model/words")
    scored = stored(examples.select(
        *shown, scoring.probability(scoring.linear_score(dict(by_keywords))).alias(probabilities[0]),
        scoring.probability(scoring.linear_score(dict(by_vocabulary), inputs)).alias(probabilities[1])), "scored")
    (scored.filter("held_out").agg(*[F.avg(log_loss(F.col(p), F.col(LABEL))).alias(p.replace("probability", "log_loss")) for p in probabilities])
     .select(F.lit(run).alias("run"), "*").write.mode("append").parquet(f"{folder}/comparisons"))
    return scored
