"""Generic column operations and text normalisers on made-up rows."""

from pyspark.sql import functions as F

from ledgerlens.functions import columns as C
from ledgerlens.functions import dates as D
from ledgerlens.functions import text as T


def test_cast_map_alias_rename_derive_filter_sort(spark):
    df = spark.createDataFrame([("b", "12.7", "credit"), ("a", "abc", "Credit"), ("c", None, None)],
                               "k string, v string, t string")
    cast = C.cast_column(df, "v", "int")
    assert {r.k: r.v for r in cast.collect()} == {"b": 12, "a": None, "c": None}
    mapped = C.map_column(df, "k", F.upper)
    assert sorted(r.k for r in mapped.collect()) == ["A", "B", "C"]
    assert C.project_alias(df, {"k": "user_id"}).columns == ["user_id"]
    assert C.rename_columns(df, {"t": "transaction_type"}).columns == ["k", "v", "transaction_type"]
    assert "n" in C.derive_columns(df, {"n": F.length("k")}).columns
    assert [r.k for r in C.filter_by_type(df, "credit", "t").collect()] == ["b"]
    assert [r.k for r in C.sort_by_key(df, "k").collect()] == ["a", "b", "c"]


def test_text_normalisers(spark):
    df = spark.createDataFrame([(" EN ", "v1.2.3", "(not set)", " Phone "), ("en_US", "V2", "", None),
                                (None, None, None, None)], "l string, v string, c string, m string")
    got = df.select(T.normalize_language("l").alias("l"), T.normalize_version("v").alias("v"),
                    T.normalize_city("c").alias("c"), T.normalize_model("m").alias("m")).collect()
    assert [tuple(r) for r in got] == [("en", "1.2.3", None, "Phone"), ("en-us", "2", None, None),
                                       (None, None, None, None)]


def test_words_and_business_names(spark):
    df = spark.createDataFrame([("Paid ₹500 for Chai-pātī, ok? ٢٣ नमस्ते",), (None,)], "s string")
    assert df.select(T.words("s").alias("w")).first().w == ["paid", "500", "for", "chai", "pātī", "ok", "٢٣", "नमस्ते"]
    names = spark.createDataFrame([("  Ārya Store ",), ("   ",)], "n string")
    assert [r.k for r in names.select(T.business_name_key("n").alias("k")).collect()] == ["ārya store", None]


def test_dates(spark):
    df = spark.createDataFrame([(1633051286, "2021-10-31T23:30:00-05:00"), (None, "0000-00-00 00:00:00"),
                                (99999999999999, "2021-02-30")], "s bigint, t string")
    got = df.select(D.epoch_to_date("s").alias("d"), D.leading_date("t").alias("ld"),
                    D.month_bucket(F.col("t"), calendar=False).alias("m")).collect()
    assert str(got[0].d) == "2021-10-01" and str(got[0].ld) == "2021-10-31" and got[0].m == 10
    assert got[1].d is None and got[1].ld is None and got[1].m is None
    assert got[2].d is None and got[2].ld is None
