"""Received CSV files merged into the exports, and loaded all or nothing."""

import datetime as dt

import pytest

from ledgerlens import jobs

UTC = dt.timezone.utc
FILES = "drop_id bigint, source string, file_name string, received_at timestamp, body string"
GOOD = '"{""amount"": 5, ""amount"": 4.5}"'


def files(spark, *bodies, source="transactions"):
    """Made-up files, the later ones received later."""
    return spark.createDataFrame([(i, source, f"{i}.csv", dt.datetime(2022, 1, 1 + i, tzinfo=UTC), b) for i, b in enumerate(bodies)], FILES)


@pytest.fixture
def drops_dir(spark, tmp_path):
    head = "doc_id,timestamp,data\n"
    bodies = [head + f"a,t,{GOOD}\nb,t,{GOOD}\n", head + f"c,t,{GOOD}\nd,t\ne,t,[]\n", head + f"f,t,{GOOD}\ng,t,null\nh,t\n", head, head + "i,t,\n"]
    files(spark, *bodies).write.parquet(str(tmp_path / "csv_drops.parquet"))
    return str(tmp_path)


def test_files_load_as_a_whole_or_not_at_all(spark, drops_dir, tmp_path):
    target = str(tmp_path / "target")
    for copies in (1, 2):  # a second run appends again
        got = jobs.load_files_all_or_nothing(spark, drops_dir, target=target)
        assert sorted(tuple(r) for r in got.collect()) == [
            (0, "0.csv", True, 2, None, None), (1, "1.csv", False, 0, 2, "malformed_record"), (2, "2.csv", False, 0, 2, "bad_document"),
            (3, "3.csv", True, 0, None, None), (4, "4.csv", False, 0, 1, "bad_document")]
        assert sorted((r.drop_id, r.doc_id, float(r.amount)) for r in spark.read.parquet(target).collect()) == sorted([(0, "a", 4.5), (0, "b", 4.5)] * copies)


def test_a_bad_document_stops_the_job_on_request(spark, drops_dir, tmp_path):
    with pytest.raises(ValueError, match="record 2 of 2.csv"):
        jobs.load_files_all_or_nothing(spark, drops_dir, target=str(tmp_path / "none"), stop_at_bad_document=True)
    assert not (tmp_path / "none").exists()


def test_the_job_started_from_files_equals_one_over_merged_exports(spark, odd_dir, tmp_path):
    drops = spark.read.parquet(f"{odd_dir}/csv_drops.parquet")
    # Files as they would be received; the text writer adds a line feed to each.
    drops.selectExpr("source", "received_at", "drop_id", "rtrim('\n', body) AS value") \
        .write.partitionBy("source", "received_at", "drop_id").text(str(tmp_path / "files"))
    got = jobs.etl_run_from_csv(spark, odd_dir, str(tmp_path / "files"))
    merged = jobs.merge_transaction_drops(spark, odd_dir).withColumnRenamed("version_at", "exported_at").drop("origin")
    merged.write.parquet(str(tmp_path / "merged/transactions.parquet"))
    profiles = jobs.csv_ingest_users(spark, odd_dir).join(drops.selectExpr("drop_id", "received_at AS exported_at"), "drop_id")
    users = spark.read.parquet(f"{odd_dir}/users.parquet")
    users.unionByName(profiles.select(users.columns)).write.parquet(str(tmp_path / "merged/users.parquet"))
    events = spark.read.parquet(f"{odd_dir}/analytics.parquet")
    new = jobs.csv_ingest_analytics(spark, odd_dir).join(events, "event_id", "left_anti").where("event_id is not null").dropDuplicates(["event_id"])
    events.unionByName(new.select(events.columns)).write.parquet(str(tmp_path / "merged/analytics.parquet"))
    want = jobs.user_features(spark, str(tmp_path / "merged"))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
