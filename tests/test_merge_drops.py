"""Upsert of received CSV records into the transactions table, against a
plain Python choice of the newest version."""

from ledgerlens import jobs


def test_merge_keeps_newest_version(spark, sf001):
    table = spark.read.parquet(f"{sf001}/transactions.parquet").collect()
    received = {r.drop_id: r.received_at for r in spark.read.parquet(f"{sf001}/csv_drops.parquet").collect()}
    records = jobs.csv_ingest_transactions(spark, sf001).collect()
    best = {}

    def offer(doc, key, row):
        if doc not in best or key > best[doc][0]:
            best[doc] = (key, row)

    for r in table:
        offer(r.doc_id, (r.exported_at, 0, -1, -1, r.data is not None, r.data or ""),
              (r.timestamp, r.data, r.exported_at, "table"))
    for r in records:
        if r.doc_id is not None:
            t = received[r.drop_id]
            offer(r.doc_id, (t, 1, r.drop_id, r.record_no, r.data is not None, r.data or ""),
                  (r.timestamp, r.data, t, "drop"))
    got = {r.doc_id: (r.timestamp, r.data, r.version_at, r.origin) for r in jobs.merge_transaction_drops(spark, sf001).collect()}
    assert got == {doc: row for doc, (_, row) in best.items()}
