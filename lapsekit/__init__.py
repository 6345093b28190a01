"""Churn and retention analytics on Spark.

The package profiles and cleans customer tables, derives and selects features,
compares churned with retained customers, trains and evaluates MLlib churn
classifiers, ranks experiments and turns churn scores into risk tiers, advice
and retention campaigns.  Every operator takes and returns Spark DataFrames so
the heavy work stays inside Spark's optimizer and executors.
"""

__version__ = "0.1.0"
