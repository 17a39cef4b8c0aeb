"""Extract, transform and load, including restarts and the JDBC sink."""

import pytest

from ledgerlens import config, jobs


def _sorted(df):
    return sorted(df.collect(), key=lambda r: r.user_id)


def test_extract_tables_counts(spark, sf001):
    got = {r.table_name: r for r in jobs.extract_tables(spark, sf001).collect()}
    users = spark.read.parquet(f"{sf001}/users.parquet").count()
    assert got["users"].rows_in == got["users"].rows_out == users
    assert got["analytics"].bad_documents == 0
    assert got["transactions"].bad_documents > 0
    assert spark.table("staged_transactions").count() == got["transactions"].rows_out


def test_load_features_jdbc_round_trip(spark, sf001):
    back = jobs.load_features_jdbc(spark, sf001)
    expected = jobs.user_features_frame(spark, sf001)
    assert back.columns == expected.columns
    assert sorted(back.collect()) == sorted(expected.collect())
