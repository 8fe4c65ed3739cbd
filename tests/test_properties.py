"""Property tests: Spark's classification against a brute-force Python classifier."""

import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicklane.plans import batch
from clicklane.sources import ingest
from tests.rows import TYPED_SCHEMA, lines_df

INT64 = (-(2**63), 2**63 - 1)


def reference_status(text: str) -> str:
    """Brute-force status under the typed-member schema, with Python's strict JSON parser."""
    def reject(name):
        raise ValueError(name)

    try:
        obj = json.loads(text, parse_constant=reject)
    except ValueError:
        return "corrupt"
    if not isinstance(obj, dict):
        return "corrupt"
    user = obj.get("user")
    if user is None:
        return "valid"
    if not isinstance(user, dict):
        return "mistyped"
    uid = user.get("id")
    if uid is None:
        return "valid"
    if isinstance(uid, bool) or not isinstance(uid, int) or not INT64[0] <= uid <= INT64[1]:
        return "mistyped"
    return "valid"


scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=8),
)
members = st.dictionaries(st.sampled_from(["session_id", "id", "ip", "country"]), scalars, max_size=4)
events = st.dictionaries(
    st.sampled_from(["event_id", "user", "action", "url", "timestamp", "campaign"]),
    st.one_of(scalars, members, st.lists(scalars, max_size=2)),
    max_size=6,
)


@st.composite
def lines(draw):
    text = json.dumps(draw(events), separators=draw(st.sampled_from([(",", ":"), (", ", ": ")])))
    how = draw(st.sampled_from(["keep", "keep", "keep", "truncate", "array", "scalar", "quote", "trail"]))
    if how == "truncate" and len(text) > 1:
        text = text[: draw(st.integers(min_value=1, max_value=len(text) - 1))]
    elif how == "array":
        text = f"[{text}]"
    elif how == "scalar":
        text = json.dumps(draw(scalars))
    elif how == "quote" and '"' in text:
        i = text.index('"', 1) if text.count('"') > 1 else 0
        text = text[:i] + text[i + 1 :]
    elif how == "trail":
        text = text + draw(st.sampled_from([" ", "\t", " x", "}", "\n", "]", "] junk", " ] [ {}", ',"x":{}']))
    return text


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines(), min_size=1, max_size=40))
def test_status_matches_python_reference(spark, values):
    values = [v for v in values if v.strip(" \t\n\r\f\v")]
    if not values:
        return
    df = lines_df(spark, values)
    c = ingest.classify(df, TYPED_SCHEMA)
    got = {r.line_id: r.status for r in c.select("line_id", "status").collect()}
    want = {i + 1: reference_status(v) for i, v in enumerate(values)}
    assert got == want
    # The status must not depend on projection, caching or partitioning.
    valid = c.where(F.col("status") == "valid")
    assert valid.select("line_id").count() == sum(s == "valid" for s in want.values())
    spread = ingest.classify(df.repartition(3), TYPED_SCHEMA).where(F.col("status") == "valid").cache()
    assert sorted(r.line_id for r in spread.select("line_id").collect()) == sorted(
        k for k, s in want.items() if s == "valid"
    )
    spread.unpersist()


def test_hourly_counts_sum_to_daily(spark, sf001):
    daily = Counter()
    for r in batch.activity_counts(spark, sf001).collect():
        daily[(r.time_bucket, r.url_level1, r.url_level2, r.activity)] += r.activity_count
    hourly = Counter()
    for r in batch.activity_counts_hourly(spark, sf001).collect():
        day = None if r.time_bucket is None else r.time_bucket[:8] + "00"
        hourly[(day, r.url_level1, r.url_level2, r.activity)] += r.activity_count
    assert +daily == +hourly
