"""Properties: encoding then parsing returns the input, and counts add up."""

from __future__ import annotations

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.functions.payload import parse_payload
from tidemark.operators.events import encode_json

ids = st.one_of(st.none(), st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1))
actions = st.one_of(st.none(), st.text(max_size=40))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(ids, actions), min_size=1, max_size=40))
def test_encode_then_parse_round_trips(spark, rows):
    df = spark.createDataFrame(rows, "id bigint, action string")
    back = encode_json(df).select(parse_payload(F.col("value")).alias("p")).select("p.*")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_counts_add_up_to_records(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    records = jobs.parsed_action_events(spark, root).count()
    counts = jobs.running_action_counts(spark, root).agg(F.sum("count")).first()[0]
    assert counts == records
    lookup = jobs.user_counts_with_id(spark, root)
    assert lookup.select("id").distinct().count() == \
        jobs.running_action_counts(spark, root).count()
