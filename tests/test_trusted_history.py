"""Revision history, consolidated months and input drift against plain-Python versions of their rules."""

import re
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tarmac.operators import drift, revisions
from tarmac.operators.ranking import running_totals
from tarmac.plans import jobs
from tarmac.sources.tables import read_table


def month_of(label):
    found = re.fullmatch(r"([0-9]{4})(?:/([0-9]{1,2})|-([0-9]{2}))", label or "")
    month = int(found[2] or found[3]) if found else 0
    return f"{found[1]}/{month:02d}" if 1 <= month <= 12 else None


def lowest_null(*values):
    return tuple((v is not None, v if v is not None else 0) for v in values)


def plain_history(messages):
    by_key, versions = defaultdict(dict), set()
    for m in sorted(messages, key=lambda m: (m["timestamp"], m["partition"], m["offset"])):
        if not m["corrupt"] and m["airport_code"] is not None and m["time_label"] is not None:
            by_key[m["airport_code"], m["time_label"]][m["timestamp"]] = tuple(m[f] for f in revisions.FIGURES)
    for key, rows in by_key.items():
        opened = []
        for at, figures in rows.items():
            if not opened or before != figures:
                opened.append((at, figures))
            before = figures
        ends = [at for at, _ in opened[1:]] + [None]
        versions |= {(*key, at, end, *figures) for (at, figures), end in zip(opened, ends)}
    return versions


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_revision_history(spark, data_root, size):
    messages = jobs.ingest_all_analysis_fields(spark, f"{data_root}/{size}").collect()
    got = [tuple(r) for r in jobs.feed_revision_history(spark, f"{data_root}/{size}").collect()]
    assert len(got) == len(set(got)) > 0
    assert set(got) == plain_history(messages)


def test_revisions_across_days(spark):
    # made-up counters of one airport-month: unchanged over midnight, changed to null, and back to earlier figures
    start = datetime(2020, 5, 1, 20)
    flights = [1, 1, 1, 2, None, None, 1, 1]
    rows = [("AAA", "2020/05", start + timedelta(hours=5 * i), 0, 99 - i, False, f) for i, f in enumerate(flights)]
    rows.append(("AAA", "2020/05", start, 0, 1, False, 7))  # same time, earlier in the topic: does not count
    decoded = spark.createDataFrame(
        rows, "airport_code string, time_label string, timestamp timestamp, partition int, offset long, corrupt boolean,"
        "statistics_flights_total long",
    ).withColumns({f: F.lit(None).cast("bigint") for f in revisions.FIGURES[1:]})
    got = revisions.revision_history(decoded).orderBy("valid_from").collect()
    assert [r["statistics_flights_total"] for r in got] == [1, 2, None, 1]
    assert [r["valid_to"] for r in got] == [r["valid_from"] for r in got[1:]] + [None]
    assert revisions.revision_history(decoded.limit(0)).count() == 0


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_consolidated_months(spark, data_root, size):
    folder, best = f"{data_root}/{size}", {}

    def offer(trust, code, label, flights, minutes, carriers, source, as_of, order):
        month = month_of(label)
        if None in (code, month, flights, minutes):
            return
        key = (re.sub("[a-z]", lambda c: c[0].upper(), code.strip(" ")), month)
        best[key] = max(best.get(key, ((0,),)), ((trust, *order), (source, flights, minutes, carriers, as_of)), key=lambda b: b[0])

    for r in read_table(spark, folder, "airport_monthly_stats").collect():
        f, m, c = r["statistics_flights_total"], r["statistics_minutes_delayed_total"], r["statistics_carriers_names"]
        offer(3, r["airport_code"], r["time_label"], f, m, c, "export", None, lowest_null(f, m) + ((c is not None, c or ""),))
    for r in jobs.ingest_all_analysis_fields(spark, folder).filter("NOT corrupt").collect():
        f, m, c = r["statistics_flights_total"], r["statistics_minutes_delayed_total"], r["statistics_carriers_names"]
        offer(2, r["airport_code"], r["time_label"], f, m, c, "feed", r["timestamp"], (r["timestamp"], r["partition"], r["offset"]))
    for r in read_table(spark, folder, "stored_records").collect():
        f, m, c = r["Statistics_Flights_Total"], r["Statistics_Minutes_Delayed_Total"], r["Statistics_Carriers_Names"]
        offer(1, r["Airport_Code"], r["Time_Label"], f, m, c, "store", None, (r["_id"] or "",))
    got = [tuple(r) for r in jobs.consolidate_airport_months(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(((*key, *record) for key, (_, record) in best.items()), key=str)


def plain_drift(rows):
    years = sorted({r["year"] for r in rows})
    for year in years[1:]:
        now, past = [r for r in rows if r["year"] == year], [r for r in rows if r["year"] < year]
        for f in drift.RATIOS:
            share = lambda part, x: sum(r[f] <= x for r in part) / len(part)
            yield (f, year), (len(now), max(abs(share(now, x) - share(past, x)) for x in {r[f] for r in now + past}))
        for f in drift.CATEGORIES:
            known = {r[f] for r in past}
            yield (f, year), (len(now), sum(r[f] not in known for r in now) / len(now))


def test_model_input_drift(spark, data_root):
    clean = jobs.clean_feature_rows(spark, f"{data_root}/odd")
    rows = [r.asDict() | {"year": int(month_of(r["time_label"])[:4])} for r in clean.collect() if month_of(r["time_label"])]
    expected = dict(plain_drift(rows))
    for table in (clean, clean.unionAll(clean)):  # having every row twice changes no drift
        got = {(r["feature"], r["year"]): (r["year_rows"], r["drift"]) for r in drift.model_input_drift(table).collect()}
        assert got.keys() == expected.keys() and len(got) > 0
        assert all(got[k][1] == pytest.approx(expected[k][1]) for k in got)
    assert drift.model_input_drift(clean.limit(0)).count() == 0


def test_running_totals_broadcast_no_rows(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("g"), "id", F.lit(1).alias("n"))
    totals = running_totals(rows, ["g"], [F.col("id")], ["n"])
    assert {(r["id"], r["n_through"], r["n_total"]) for r in totals.collect()} == {
        (i, i // 3 + 1, 334 if i % 3 == 0 else 333) for i in range(1000)
    }
    assert "Broadcast" not in totals._jdf.queryExecution().executedPlan().toString()
