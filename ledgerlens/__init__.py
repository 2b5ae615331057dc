"""Credit-risk feature engineering and scoring on Spark.

The library turns landing tables of bank transactions and loan outcomes into
per-customer features and training sets, checks the quality of both inputs,
summarises feature distributions, and validates and scores whole tables of
scoring requests with a logistic model.  Every job is a DataFrame plan, so the
same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
