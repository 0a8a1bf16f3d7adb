"""The Spark payload parser against the plain-Python statement of the rules."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from payload_rules import parse_body
from tidemark.functions.payload import parse_payload
from tidemark.sources.tables import read_topic_dump, table_path

# Hand-written bodies covering each rule; made up for the test.
CASES = [
    ('{"id":1,"action":"A"}', 1, "A"),
    ('{"id":0,"action":"K"}', 0, "K"),
    ('{"id":2}', 2, None),
    ('{"action":"B"}', None, "B"),
    ("{}", None, None),
    ('{"id":3,"action":"C","x":1}', 3, "C"),
    ('{"id":"3","action":"D"}', None, "D"),
    ('{"id":1.5,"action":"E"}', None, "E"),
    ('{"id":1.0,"action":"E"}', None, "E"),
    ('{"id":1e2,"action":"E"}', None, "E"),
    ('{"id":9223372036854775808,"action":"F"}', None, "F"),
    ('{"id":-9223372036854775808,"action":"F"}', -9223372036854775808, "F"),
    ('{"ID":1,"action":"G"}', None, "G"),
    ('{"id":4,"action":7}', 4, "7"),
    ('{"id":4,"action":{"a": 1}}', 4, '{"a":1}'),
    ('{"id":4,"action":[1, "x"]}', 4, '[1,"x"]'),
    ('{"id":4,"action":true}', 4, "true"),
    ('{"id":1,"id":2,"action":"I"}', 2, "I"),
    ('{"id":1,"id":"2","action":"I"}', None, "I"),
    ('{"id":1,"id":null,"action":"I"}', None, "I"),
    ('{"id":"1","id":2,"action":"I"}', 2, "I"),
    ('{"id":1,"\\u0069d":"x","action":"I"}', None, "I"),
    ('{"\\u0069d":1,"id":2,"action":"I"}', 2, "I"),
    ("{'id':2,'action':'J'}", None, None),
    ('{"id":1,"action":"L"} tail', 1, "L"),
    ('[{"id":1,"action":"H"}]', None, None),
    ('{"id":1,"action":', None, None),
    ("not json", None, None),
    ("null", None, None),
    ('"quoted"', None, None),
    ("", None, None),
    (None, None, None),
    ('{"id":5,"action":"A\\u00f1 b\\t"}', 5, "Añ b\t"),
    ('{"id":NaN,"action":"N"}', None, None),
    ('  {"id":3,"action":"W"}', 3, "W"),
]


def test_rules_statement_matches_cases():
    for body, ident, action in CASES:
        raw = None if body is None else body.encode()
        assert parse_body(raw) == (ident, action), body


def test_spark_parser_matches_cases(spark):
    df = spark.createDataFrame([(None if b is None else b.encode(),) for b, _, _ in CASES],
                               "value binary")
    got = df.select(parse_payload(F.col("value")).alias("p")).select("p.id", "p.action").collect()
    for (body, ident, action), row in zip(CASES, got):
        assert (row.id, row.action) == (ident, action), body


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_spark_parser_matches_rules_on_tables(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    path = table_path(root, "topic_records")
    values = pq.read_table(path, columns=["value"]).column("value").to_pylist()
    distinct = sorted(set(values), key=lambda v: (v is None, v or b""))
    expected = {v: parse_body(v) for v in distinct}
    df = spark.createDataFrame([(v,) for v in distinct], "value binary")
    got = df.select("value", parse_payload(F.col("value")).alias("p")).collect()
    mismatches = [(r.value, (r.p.id, r.p.action), expected[r.value]) for r in got
                  if (r.p.id, r.p.action) != expected[r.value]]
    assert not mismatches[:5], mismatches[:5]
    assert read_topic_dump(spark, path).count() == len(values)
