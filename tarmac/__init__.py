"""tarmac: flight-delay analytics on Spark.

Monthly airport delay statistics are published as JSON messages, ingested
with checkpointed Structured Streaming, turned into delay and cancellation
features, and used to train and evaluate MLlib classifiers and a regressor.
Every job is a function from DataFrames (or paths) to DataFrames; the caller
owns the SparkSession.
"""

__version__ = "0.1.0"
