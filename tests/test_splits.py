"""Split laws and the distributed consecutive index."""

import math

from pyspark.sql import functions as F

from tarmac.operators import features, splitting
from tarmac.operators.ranking import consecutive_index
from tarmac.sources.tables import read_table


def _clean(spark, data_root, scale="sf0.01"):
    stats = read_table(spark, f"{data_root}/{scale}", "airport_monthly_stats")
    return features.clean_feature_rows(features.delay_features(stats))


def test_random_split_is_within_tolerance_and_repeatable(spark, data_root):
    clean = _clean(spark, data_root)
    n = clean.count()
    a = splitting.random_split(clean)
    train = a.filter(F.col("split") == "train").count()
    assert abs(train - 0.7 * n) <= 4 * math.sqrt(0.21 * n) + 1
    assert a.count() == n
    again = splitting.random_split(clean).filter(F.col("split") == "train").count()
    assert again == train


def test_hash_split_ignores_partitioning(spark, data_root):
    clean = _clean(spark, data_root, "odd")
    one = splitting.hash_split(clean.coalesce(1))
    many = splitting.hash_split(clean.repartition(13, "carrier_flight_id"))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    per_key = one.groupBy("origin_airport", "time_label").agg(F.count_distinct("split").alias("n"))
    assert per_key.filter(F.col("n") > 1).count() == 0


def test_label_balance_keeps_an_empty_split(spark, data_root):
    clean = _clean(spark, data_root)
    rows = {r["split"]: r for r in splitting.label_balance(splitting.hash_split(clean, train_fraction=1.0)).collect()}
    assert rows["test"]["rows"] == 0 and rows["test"]["majority_share"] is None
    assert rows["train"]["rows"] == clean.count()


def test_consecutive_index_over_many_partitions(spark):
    # made-up values with many ties in the count column
    data = [(f"v{i:04d}", (i * 7) % 11) for i in range(500)]
    df = spark.createDataFrame(data, "value string, n long").repartition(17)
    indexed = consecutive_index(df, [F.col("n").desc(), F.col("value").asc()], "idx")
    got = sorted((r["idx"], r["value"]) for r in indexed.collect())
    expected = [v for v, _ in sorted(data, key=lambda x: (-x[1], x[0]))]
    assert [i for i, _ in got] == list(range(500))
    assert [v for _, v in got] == expected
