"""Message decoding against a plain-Python decoder, and edge bodies."""

import pytest

from tarmac.functions.messages import decode_messages
from tarmac.operators import feed
from tarmac.schema import ANALYSIS_FIELDS, STREAM_FIELDS
from tarmac.sources.tables import read_table
from tests.brute import decode


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_analysis_fields_match_plain_python(spark, data_root, scale):
    messages = read_table(spark, f"{data_root}/{scale}", "feed_messages")
    decoded = feed.decode_analysis_fields(messages, with_reason=True)
    got = {(r["partition"], r["offset"]): r.asDict() for r in decoded.collect()}
    raw = messages.select("partition", "offset", "value").collect()
    assert len(got) == len(raw)
    for r in raw:
        expected, reason = decode(r["value"], ANALYSIS_FIELDS)
        row = got[(r["partition"], r["offset"])]
        assert row["reason"] == reason, (r["value"], row)
        assert row["corrupt"] == (reason is not None)
        for name, _ in ANALYSIS_FIELDS:
            if expected[name] == "<open>":
                continue
            assert row[name] == expected[name], (name, r["value"], row)


def test_stream_fields_use_32_bit_totals(spark):
    # made-up message bodies for the test
    bodies = [
        '{"Airport.Code":"ABCD","Statistics.Flights.Total":3000000000,"Statistics_Minutes_Delayed_Total":7}',
        '{"airport_code":"wxyz","statistics_flights_total":12,"Time_Label":"2020/01"}',
        '{"Airport_Code":"QQQQ","Statistics_Flights_Total":"12","Statistics_Minutes_Delayed_Total":1.5}',
        "not json",
        "",
        None,
        "[1, 2]",
    ]
    df = spark.createDataFrame([(b.encode() if b is not None else None,) for b in bodies], "value binary")
    rows = feed.decode_stream_fields(df).collect()
    for body, row in zip(bodies, rows):
        expected, _ = decode(body.encode() if body is not None else None, STREAM_FIELDS)
        assert row.asDict() == {k: v for k, v in expected.items()}


# made-up message bodies for the test, including deliberately broken ones
@pytest.mark.parametrize(
    "body, a_b, c_d, reason",
    [
        ('{"a_b":1,"z":2}', 1, None, None),
        ('{"a.b":1,"c.d":"x"}', 1, "x", None),
        ('{"A_B":1,"c_d":"x"}', 1, "x", None),
        ('{"a_b":"7","c_d":"y"}', None, "y", "bad_type"),
        ('{"a_b":1.5,"c_d":"x"}', None, "x", "bad_type"),
        ('{"a_b":12.0,"c_d":"x"}', None, "x", "bad_type"),
        ('{"a_b":3000000000,"c_d":"x"}', None, "x", "bad_type"),
        ('{"a_b":null,"c_d":"x\\u00f8"}', None, "xø", None),
        ('{"_a_b_":1,"c_d":"x"}', None, "x", None),
        ('{"a_b":1} trash', None, None, "not_json"),
        ('{"a_b":1}{"a_b":2}', None, None, "not_json"),
        ('{"a_b":1},{"a_b":2}', None, None, "not_json"),
        ('{"a_b":1},0] junk', None, None, "not_json"),
        ('{"a_b":1},0]', None, None, "not_json"),
        ('{"a_b":1}]', None, None, "not_json"),
        ("not json", None, None, "not_json"),
        ("[1]", None, None, "not_json"),
        ("", None, None, "empty"),
        (None, None, None, "empty"),
    ],
)
def test_edge_bodies(spark, body, a_b, c_d, reason):
    df = spark.createDataFrame([(body.encode() if body is not None else None,)], "value binary")
    row = decode_messages(df, [("a_b", "int"), ("c_d", "string")]).first()
    assert (row["a_b"], row["c_d"], row["reason"], row["corrupt"]) == (a_b, c_d, reason, reason is not None)


def test_invalid_utf8_is_not_json(spark):
    # made-up body with a deliberately invalid UTF-8 sequence
    df = spark.createDataFrame([(b'{"a_b":"\xc3\x28"}',)], "value binary")
    row = decode_messages(df, [("a_b", "int")]).first()
    assert row["reason"] == "not_json"


def test_filters_do_not_reach_into_decoding(spark, data_root):
    messages = read_table(spark, f"{data_root}/sf0.01", "feed_messages")
    plan = feed.bad_messages(messages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
