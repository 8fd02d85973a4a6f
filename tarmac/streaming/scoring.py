"""Score feed messages as they arrive with a model fitted beforehand.

The logistic regression and its encoders are fitted once on the exported
statistics before the stream starts; each micro-batch is then scored by a
stateless projection, so scoring the same rows in one batch gives the same
values.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tarmac.operators.features import clean_feature_rows, delay_features
from tarmac.operators.feed import decode_analysis_fields
from tarmac.operators.models import probability_of_delay
from tarmac.sources.store import Store, append_stream, run_to_end
from tarmac.sources.topic import Topic, read_stream


def stream_score(
    spark: SparkSession,
    topic: Topic,
    encoders: PipelineModel,
    classifier,
    table: Store,
    checkpoint: str,
) -> None:
    """Append (position, airport, month, probability, prediction) for every
    complete message whose airport and carrier list were seen in training."""
    decoded = decode_analysis_fields(read_stream(spark, topic)).filter(~F.col("corrupt"))
    rows = clean_feature_rows(delay_features(decoded, keep=("partition", "offset")))
    scored = classifier.transform(encoders.transform(rows))
    out = scored.select(
        "partition", "offset", "origin_airport", "time_label",
        probability_of_delay().alias("probability"), "prediction",
    )
    run_to_end(append_stream(out, table, checkpoint))
