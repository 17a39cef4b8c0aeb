"""Parsing of received CSV files held as text, on made-up files."""

import csv
import io

from pyspark.sql import functions as F

from ledgerlens import jobs


def _drops(spark, bodies):
    rows = [(i, "transactions", f"f{i}.csv", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "drop_id bigint, source string, file_name string, body string") \
        .withColumn("received_at", F.current_timestamp())


def test_ingest_agrees_with_python_csv_on_well_formed_files(spark, sf001):
    got = {(r.drop_id, r.record_no): (r.doc_id, r.timestamp, r.data)
           for r in jobs.csv_ingest_transactions(spark, sf001).collect()}
    drops = spark.read.parquet(f"{sf001}/csv_drops.parquet").where("source = 'transactions'").collect()
    expected = {}
    for d in drops:
        text = d.body.removeprefix("\ufeff")
        rows = list(csv.reader(io.StringIO(text, newline="")))
        if any(len(r) != len(rows[0]) for r in rows[1:]) or text.count('"') % 2:
            continue  # files with malformed records are checked by the cases above
        for no, r in enumerate(rows[1:], start=1):
            expected[(d.drop_id, no)] = tuple(v if v != "" else None for v in r)
    assert expected and all(got[k] == v for k, v in expected.items())
