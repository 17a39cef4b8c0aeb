"""Column functions over JSON documents, on small made-up documents."""

import json

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import json as J
from ledgerlens import jobs as jobs
from ledgerlens.operators import extract as X

# A made-up profile: a number, a string and JSON text where other documents have records.
PROFILE = json.dumps({
    "id": "p1", "rating": {"stars": 3, "by": {"app": "x", "n": [1, {"k": 2}]}},
    "user_last_activity": {"_seconds": "1600000000"}, "user_signup_date": '{"_seconds": 5}',
})


def one(spark, doc, col):
    return spark.createDataFrame([(doc,)], "d string").select(col.alias("v")).first()["v"]


def read(spark, doc, path):
    row = X.read_path(spark.createDataFrame([(doc,)], "data string"), path, present_col="present").first()
    return row["value"], row["present"]


def test_presence_of_paths(spark):
    assert read(spark, PROFILE, "rating.by.app") == ("x", True)
    assert read(spark, PROFILE, "rating.by.none") == (None, False)
    assert read(spark, PROFILE, "user_signup_date._seconds") == (None, False)  # a string is not entered
    assert read(spark, '{"a": {"b": null}}', "a.b") == (None, True)


def test_required_path_of_registered_job(spark, data_root):
    assert jobs.json_path_strict(spark, f"{data_root}/sf0.001").count() > 0


@pytest.mark.parametrize("doc,expected", [
    ('{"a":{"b":5}}', "5"), ('{"a":{"b":"5"}}', "5"), ('{"a":{"b":12.7}}', "12.7"),
    ('{"a":{"b":null}}', None), ('{"a":{}}', None), ('{"a":null}', None), ('{"a":3}', None), ('{"a":"{\\"b\\": 5}"}', None),
    ('{"a":[1]}', None), ('{"A":{"b":5}}', None), ('{"a":{"b":{"c":1}}}', '{"c":1}'),
    ('{"a":{"b":4102444800}}', "4102444800"), ('{"a":{"b":1,"b":2}}', "2"),
    ('{"a":{"b":NaN}}', None), ("{'a':{'b':5}}", None), ("{bad", None), (None, None), ("null", None),
    ("[1]", None),
])
def test_path_reading_edge_cases(spark, doc, expected):
    assert read(spark, doc, "a.b")[0] == expected


@pytest.mark.parametrize("doc,valid", [
    ('{"a":1}', True), ('{"a":1,"a":2}', True), (" {\"a\":1}", True), ("{'a':1}", False), ('{"a":1', False),
    ("null", False), ("[]", False), ("[1]", False), ("3", False), (None, False), ('{"a":NaN}', False),
])
def test_valid_document(spark, doc, valid):
    assert one(spark, doc, J.valid_document(F.col("d"))) is valid


@pytest.mark.parametrize("text,kind,expected", [
    ("1633051286", "integer", 1633051286), ("1633051286.9", "integer", 1633051286), ("abc", "integer", None),
    ("4", "double", 4.0), ("4.5", "double", 4.5), ("x", "double", None),
    ("99.50", "decimal", 99.5), ("1,250", "decimal", None), ("1.0E9", "decimal", 1e9), ("-5", "decimal", -5.0),
])
def test_coercions(spark, text, kind, expected):
    v = one(spark, text, J.coerce(F.col("d"), kind))
    assert (float(v) if v is not None else None) == (float(expected) if expected is not None else None)


def test_project_documents(spark):
    docs = spark.createDataFrame([(PROFILE,), ("{bad",)], "data string")
    first, second = (r.record for r in X.project_documents(docs, J.USER_SPEC).collect())
    assert first.asDict() == {"id": "p1", "user_last_activity": "1600000000", "user_signup_date": None, "rating": "3"}
    assert second is None


def _users(spark, *docs):
    return spark.createDataFrame([(f"d{i}", d) for i, d in enumerate(docs)], "doc_id string, data string") \
        .withColumn("exported_at", F.current_timestamp())
