"""Flattening and the key census against plain Python over the same rows."""

import json
from collections import Counter

from ledgerlens import jobs


def _obj(text):
    if text is None:
        return None
    try:
        v = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (list, dict)):
        return json.dumps(v, separators=(",", ":"))
    return None  # numbers are compared apart, their text form differs between writers


def _walk(obj, prefix=()):
    for k, v in obj.items():
        if isinstance(v, dict):
            yield prefix + (k,), v, True
            yield from _walk(v, prefix + (k,))
        else:
            yield prefix + (k,), v, False


def test_flatten_full_path_matches_python(spark, sf001):
    users = spark.read.parquet(f"{sf001}/users.parquet").collect()
    expected = {}
    for u in users:
        obj = _obj(u.data)
        if obj is None:
            continue
        for path, v, is_obj in _walk(obj):
            if not is_obj:
                expected.setdefault((u.doc_id, "_".join(path)), []).append(v)
    got = {}
    for r in jobs.flatten_full_path(spark, sf001).collect():
        got.setdefault((r.doc_id, r.key), []).append(r.value)
    assert set(got) == set(expected)
    for k, values in expected.items():
        texts = got[k]
        assert len(texts) == len(values)
        if len(values) == 1:
            v, t = values[0], texts[0]
            if isinstance(v, (int, float)) and not isinstance(v, bool):
                assert float(t) == float(v)
            else:
                assert t == _text(v)


def test_key_census_matches_python(spark, sf001):
    expected = Counter()
    for table in ("users", "transactions"):
        for row in spark.read.parquet(f"{sf001}/{table}.parquet").select("data").collect():
            obj = _obj(row.data)
            if obj is None:
                continue
            seen = set()
            for path, v, is_obj in _walk(obj):
                kind = ("object" if is_obj else "array" if isinstance(v, list) else "string" if isinstance(v, str)
                        else "boolean" if isinstance(v, bool) else "null" if v is None else "number")
                seen.add((".".join(path), kind))
            for p, k in seen:
                expected[(table, p, k)] += 1
    got = {(r.table_name, r.path, r.kind): r.rows for r in jobs.json_key_census(spark, sf001).collect()}
    assert got == dict(expected)


def test_flatten_parent_key_matches_python(spark, sf001):
    users = spark.read.parquet(f"{sf001}/users.parquet").collect()
    expected = {}
    for i, u in enumerate(users):
        obj = _obj(u.data)
        if obj is None:
            continue
        groups = {}
        for path, v, is_obj in sorted(_walk(obj), key=lambda x: x[0]):
            if not is_obj:
                key = (path[-2] if len(path) > 1 else "_") + "." + path[-1]
                groups.setdefault(key, []).append(v)
        for key, values in groups.items():
            expected.setdefault((u.doc_id, key), []).append(len(values))
    got = {}
    for r in jobs.flatten_parent_key(spark, sf001).collect():
        got.setdefault((r.doc_id, r.key), []).append(len(r["values"]))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expected.items()}
