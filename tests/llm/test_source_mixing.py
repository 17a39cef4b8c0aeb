import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import source_mixing as M
from tests.llm.rows import ODD_TEXTS, documents, prose, words_of


def targets(sizes: dict, weights=(5, 2, 1), most=3):
    """Share out by weight, again and again, what sources at their limit cannot take."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in full]
        rest = total - sum(full.values())
        share = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s: most * sizes[s] for s in free if share[s] > most * sizes[s]}
        if not above:
            return full | share
        full |= above


def test_targets(spark):
    for sizes in ({"a": 10, "b": 1000, "c": 500, None: 40}, {"x": 5}, {"a": 0, "b": 7, "B": 3, "é": 90, "z": 1, "zz": 1}):
        rows = spark.createDataFrame(list(sizes.items()), "source string, size bigint")
        got = {r.source: r.target for r in M.source_targets(rows).collect()}
        assert got == pytest.approx(targets(sizes))


def test_mix_meets_targets_and_takes_no_document_too_often(spark):
    texts = ODD_TEXTS + [prose(i, 200 + 40 * (i % 30)) for i in range(300)] + [prose(7, 60_000)]
    sources = [None if i % 97 == 0 else "hot" if i % 3 == 0 else f"s{i % 4}" for i in range(len(texts))]
    docs = documents(spark, texts, sources=sources)
    rows = M.mix_report(docs).collect()
    assert len(rows) == len(texts)
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r["size"] == len(words_of(texts[r.doc_id]))
        assert 0 <= r.taken <= 3 * r["size"]
        taken[sources[r.doc_id]] += r.taken
        target[sources[r.doc_id]] = r.target
    for s in target:
        assert abs(taken[s] - target[s]) <= 3 * M.BLOCK_WORDS, s
    assert {(r.doc_id, r.taken) for r in M.mix_report(docs).collect()} == {(r.doc_id, r.taken) for r in rows}


def test_small_sources_meet_their_targets(spark):
    texts = [prose(i, 40 + 9 * i) for i in range(60)]
    rows = M.mix_report(documents(spark, texts, sources=[f"s{i:02}" for i in range(60)])).collect()
    assert len(rows) == 60
    for r in rows:
        assert abs(r.taken - r.target) <= 4, r


def test_permutation(spark):
    rows = spark.range(1000).withColumn("size", F.lit(1000))
    got = [r.p for r in rows.select(M.permuted(F.col("id"), F.col("size"), F.lit(3)).alias("p")).collect()]
    assert sorted(got) == list(range(1000))
    assert sum(abs(a - b) == 1 for a, b in zip(got, got[1:])) < 20


def test_mixed_passages_come_from_their_documents(spark):
    texts = [prose(i, 700) for i in range(30)] + ["", None]
    docs = documents(spark, texts, sources=["a", "b"] * 16)
    mixed = M.mix_documents(docs)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert rows and all(r.text and r.text in texts[r.doc_id] for r in rows)
    assert M.mix_report(documents(spark, [])).count() == 0 == M.mix_documents(documents(spark, [])).count()


def test_other_columns_may_have_any_name(spark):
    docs = documents(spark, [prose(i, 300) for i in range(6)]).withColumns({c: F.lit(c) for c in ("row", "slot", "size", "start", "target")})
    assert M.mix_documents(docs).count() > 0 < M.mix_report(docs).count()


def test_drawn_slots_are_never_sent_to_every_task(spark, capsys):
    sized = spark.range(50).selectExpr("id AS row", "'web' AS source", "1000 AS size")
    M.draw_mix(sized, M.source_targets(sized)).explain()
    plan = capsys.readouterr().out
    assert re.search(r"SortMergeJoin \[source_number#\d+L?, block#\d+L?\]", plan), plan
