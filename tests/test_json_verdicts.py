"""Response classification against a brute-force Python classifier, on hand-made and generated bodies."""

import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daylake.functions import json as J


def _reject_constant(name):
    raise ValueError(name)


def brute_verdict(status, body):
    """The rules written plainly with Python's strict JSON parser."""
    if status != 200:
        return "http_error"
    if body is None or len(body.encode("utf-8")) == 0:
        return "empty_body"
    try:
        value = json.loads(body, parse_constant=_reject_constant)
    except ValueError:
        return "not_json"
    if not isinstance(value, list):
        return "not_array"
    if any(not isinstance(x, dict) for x in value):
        return "not_objects"
    return "ok"


# Made-up bodies covering each rule: errors, empty, truncated, junk after the array, wrapped arrays,
# scalars, pretty-printed arrays and non-ASCII text.
CASES = [
    (401, '{"message":"unauthorized"}'), (500, "<html>oops</html>"), (204, ""), (200, ""),
    (200, "   "), (200, "[]"), (200, "[ ]"), (200, '[{"id":"a"}]'), (200, '[{"id":'), (200, '{"id":"a"}'),
    (200, '[{"id":"a"}] junk'), (200, '[{"id":"a"}]]'), (200, '[1,2]'), (200, '[{"id":"a"},2]'),
    (200, '[{"id":"a"},null]'), (200, "null"), (200, '"text"'), (200, '[\n  {"id": "a"},\n  {"id": "b"}\n]\n'),
    (200, '[{"id":"é"}]'), (200, '{"data":[{"id":"a"}]}'), (200, "[{'id':'a'}]"), (200, '[{"v":NaN}]'),
    (200, '[{"v":01}]'), (200, '[{"v":1,}]'), (200, '[{"id":"a"}],[{"id":"b"}]'), (200, '\t[{"id":"a"}]\r\n'),
]


def _classify(spark, rows):
    df = spark.createDataFrame(rows, "status int, body string")
    out = J.classify_frame(df).collect()
    return [(r["status"], r["body"], r["verdict"], r["elements"], r["body_bytes"]) for r in out]


def test_hand_made_cases(spark):
    for status, body, verdict, elements, nbytes in _classify(spark, CASES):
        assert verdict == brute_verdict(status, body), body
        expect_elements = len(json.loads(body)) if verdict in ("ok", "not_objects") else None
        assert elements == expect_elements, body
        assert nbytes == len(body.encode("utf-8"))


scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**12, 10**12),
                    st.floats(allow_nan=False, allow_infinity=False), st.text(max_size=8))
values = st.recursive(scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=4), st.dictionaries(st.text(max_size=5), inner, max_size=4)), max_leaves=12)
bodies = st.tuples(values, st.booleans(), st.sampled_from(["", " ", "\n", " junk", "]", ",1", "}"]))


@settings(max_examples=60, deadline=None)
@given(st.lists(bodies, min_size=1, max_size=25))
def test_generated_bodies(spark, items):
    rows = []
    for value, pretty, tail in items:
        text = json.dumps(value, indent=2 if pretty else None, ensure_ascii=False) + tail
        rows.append((200, text))
    for status, body, verdict, _, _ in _classify(spark, rows):
        assert verdict == brute_verdict(status, body), body


def test_pretty_and_compact_agree(spark):
    value = [{"id": "a", "n": 1.5, "tags": ["x"]}, {"id": "b", "n": None}]
    rows = [(200, json.dumps(value)), (200, json.dumps(value, indent=4))]
    verdicts = {r[2] for r in _classify(spark, rows)}
    assert verdicts == {"ok"}


def test_repeated_key_is_valid_json(spark):
    body = '[{"id":"a","n":1,"n":2}]'  # made up for the test
    row = J.classify_frame(spark.createDataFrame([(200, body)], "status int, body string")).first()
    assert (row["verdict"], row["elements"]) == (J.OK, 1)


def test_classifying_copies_no_element(spark):
    """Elements are only looked at: turning each into a VARIANT of its own takes several times as long as parsing the body."""
    classified = J.classify_frame(spark.createDataFrame(CASES, "status int, body string"))
    plan = classified._jdf.queryExecution().optimizedPlan().toString()
    assert "variant_get(" in plan and not re.search(r"variant_get\([^()]*, (array<variant>|ArrayType\(VariantType)", plan)


def test_bodies_beyond_a_variant_get_the_same_verdicts(spark, monkeypatch):
    """Bodies of any size take the way of those that no VARIANT can hold."""
    monkeypatch.setattr(J, "LONG_BODY", 0)
    monkeypatch.setattr(J, "wrapped_variant", lambda body: F.call_function("try_parse_json", F.lit("{")))
    test_hand_made_cases(spark)
    test_pretty_and_compact_agree(spark)
    rows = spark.createDataFrame([('[{"a": 1}, {"b": [1, "x"]}]',), ("[]",)], "body string")
    same = rows.select(F.to_json(J.element_variants("body")) == F.to_json(J._long_array(F.col("body"))))
    assert [r[0] for r in same.collect()] == [True, True]
