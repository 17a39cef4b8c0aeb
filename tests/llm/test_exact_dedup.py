import hashlib

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import exact_dedup as E
from ledgerlens.llm import words as W
from tests.llm.rows import ODD_TEXTS, documents, prose


@pytest.mark.parametrize("primes", [E.PRIMES, (5,)])  # five hashes only: fingerprints mislead all the time
def test_groups_are_those_of_equal_texts(spark, primes):
    long = "long text " * 15000
    texts = ODD_TEXTS + [prose(1, 40), prose(2, 40), prose(1, 40), "", "two words", long, long, long[:-1] + "x"]
    got = {r.doc_id: r for r in E.exact_duplicates(documents(spark, texts), primes=primes).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        same = [j for j, t in enumerate(texts) if (t or "") == (text or "")]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
        assert got[i].text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_hashes_of_chunks_combine_to_the_hash_of_the_text():
    data, offsets = W.text_bytes(pa.array(["", "a", "abc" * 100, "ü" * 33, None]))
    for whole, parts in zip(*(E.fingerprint_texts(data, *E.cut_chunks(offsets, chunk)) for chunk in (E.CHUNK, 7))):
        assert np.array_equal(whole, parts)


def test_texts_of_many_chunks(spark):
    long = "0123456789abcde\n" * (1 << 20)  # 16 MB
    got = E.exact_duplicates(documents(spark, [long, long[:-1] + "x", long])).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got) == [(0, 2, 2), (1, 1, 1), (2, 2, 2)]


def test_repeated_rows_leave_one(spark):
    docs = documents(spark, ["same", "same", "same", "other", "other", None], ids=[1, 2, 2, None, None, None])
    kept = E.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, ""), (0, "other"), (2, "same")]
    assert sum(r.kept for r in E.exact_duplicates(docs).collect()) == 3
    assert E.exact_duplicates(documents(spark, [])).count() == 0
