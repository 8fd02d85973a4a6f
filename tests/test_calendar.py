"""Months, gaps and forecasts of airport statistics."""

import re

import pytest
from pyspark.sql import functions as F

from tarmac.functions.months import month_label, month_number
from tarmac.operators import calendar, causes, forecast
from tarmac.plans import jobs
from tarmac.schema import ANALYSIS_FIELDS
from tarmac.sources.tables import read_table
from tests.brute import decode


def plain_month(label):
    found = re.fullmatch(r"([0-9]{4})(/[0-9]{1,2}|-[0-9]{2})", label or "")
    return int(found[1]) * 12 + int(found[2][1:]) - 1 if found and 1 <= int(found[2][1:]) <= 12 else None


def test_month_labels(spark):
    labels = ["2010/03", "2010-03", "2010/3", "2010-3", "2010/13", "2010/0", "2010/03\n", " 2010/03", "", None, "0009/12", "x" * 5000]
    number = month_number(F.col("label"))
    rows = spark.createDataFrame([(x,) for x in labels], "label string").select(number, month_label(number)).collect()
    assert [row[0] for row in rows] == [plain_month(x) for x in labels]
    assert rows[1][1] == "2010/03" and rows[10][1] == "0009/12" and rows[3][1] is None


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_missing_months_equal_plain_python(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    exported, sent = {}, set()
    for row in read_table(spark, data_dir, "airport_monthly_stats").select("airport_code", "time_label").collect():
        if row[0] is not None and plain_month(row[1]) is not None:
            exported.setdefault(row[0], set()).add(plain_month(row[1]))
    for row in read_table(spark, data_dir, "feed_messages").select("value").collect():
        fields, reason = decode(row["value"], ANALYSIS_FIELDS)
        if reason is None:
            sent.add((fields["airport_code"], plain_month(fields["time_label"])))
    expected = {
        (code, f"{month // 12:04}/{month % 12 + 1:02}", (code, month) in sent)
        for code, months in exported.items() for month in range(min(months), max(months)) if month not in months
    }
    got = [tuple(row) for row in jobs.missing_airport_months(spark, data_dir).collect()]
    assert len(got) == len(expected) > 0 and set(got) == expected


def test_gaps_shorten_a_baseline(spark):
    # made-up statistics: quiet months, a gap, then one month with heavy delays
    months = [*range(1, 7), 12]
    rows = [("AAAA", f"2020/{m}", 10, 10 + m % 2) for m in months[:-1]] + [("AAAA", "2020-12", 10, 900), ("BBBB", "2020/12", 10, 900)]
    stats = "airport_code string, time_label string, statistics_flights_total long, statistics_minutes_delayed_total long"
    found = calendar.unusual_delay_months(spark.createDataFrame(rows, stats)).collect()
    assert [(r["airport_code"], r["month"], r["baseline_months"]) for r in found] == [("AAAA", "2020/12", 6)]
    assert calendar.unusual_delay_months(spark.createDataFrame(rows[1:], stats)).isEmpty()  # five months are too few


def test_carrier_lists(spark):
    lists = {
        "A Air, Inc.,B Co.": ["A Air, Inc.", "B Co."], "A Air,Inc., B Co.": ["A Air, Inc.", "B Co."], " b  c ,, b c,B C": ["b c", "B C"],
        "X Inc.,Y": ["X Inc.", "Y"], "X, Inc. Air": ["X", "Inc. Air"], "X,  Inc. ": ["X, Inc."], "": [], None: None,
    }
    rows = spark.createDataFrame([(x,) for x in lists], "listed string").select(causes.carrier_names(F.col("listed"))).collect()
    assert [row[0] for row in rows] == list(lists.values())


def test_forecasts_keep_to_the_past(spark, data_root):
    stats = read_table(spark, f"{data_root}/sf0.1", "airport_monthly_stats")
    whole = forecast.forecast_rows(stats)
    cut = 2021 * 12
    past = forecast.forecast_rows(stats.filter(month_number(F.col("time_label")) < cut))
    columns = ["airport_code", "target", *[F.round(c, 9).alias(c) for c in forecast.INPUTS]]
    assert past.select(columns).exceptAll(whole.filter(F.col("target") <= cut).select(columns)).isEmpty()

    found = jobs.forecast_next_month_delay(spark, f"{data_root}/sf0.1")
    means = {r["is_delayed"]: r["p"] for r in found.groupBy("is_delayed").agg(F.avg("probability").alias("p")).collect()}
    assert means[1] > means[0] + 0.2
    assert found.agg(F.min("target_month")).first()[0] >= "2020/01"
    assert found.filter((F.col("probability") > 0.5) != (F.col("prediction") == 1)).isEmpty()
    assert found.count() == found.select("airport_code", "target_month").distinct().count()


def test_forecast_without_both_classes_repeats_the_label(spark):
    rows = [("AAAA", f"2020/{m}", 1, 20) for m in range(1, 5)]
    stats = "airport_code string, time_label string, statistics_flights_total long, statistics_minutes_delayed_total long"
    made = forecast.forecast_rows(spark.createDataFrame(rows, stats))
    assert forecast.train(made, 2021 * 12, "unused") is None
    found = forecast.forecasts(made, None, 2020 * 12)
    assert [tuple(r)[1:] for r in found.orderBy("target_month").collect()] == [
        ("2020/02", 1, 1.0, 1.0, 1), ("2020/03", 1, 1.0, 1.0, 1), ("2020/04", 1, 1.0, 1.0, 1), ("2020/05", None, 1.0, 1.0, 1)
    ]
