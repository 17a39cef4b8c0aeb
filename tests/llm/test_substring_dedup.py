import re

import pytest

from ledgerlens.llm import substring_dedup as S
from tests.llm.rows import ODD_TEXTS, documents, prose


def expected(texts: dict, window: int) -> dict:
    """Kept words of each text, from all windows of all texts."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k : k + window]), i)
    kept = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k : k + window])] < i for j in range(window)}
        kept[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return kept


@pytest.mark.parametrize("window, anchor", [(50, 10), (8, 3), (5, 5)])
def test_removed_words_match_a_comparison_of_all_windows(spark, window, anchor):
    passage, other = prose(1, 70), prose(2, 55)
    texts = ODD_TEXTS + [passage, other] + [prose(10 + i, 30 + i) + passage + prose(30 + i, 20) + other[: 40 * i] for i in range(8)]
    texts += [prose(5, 400)] * 3 + [prose(5, 200) + "edit " + prose(5, 400), "same " * 300, "same " * 120, passage * 3]
    texts += [prose(60 + i, 120, vocabulary=3) for i in range(6)]
    got = S.remove_repeats(documents(spark, texts), window=window, anchor_words=anchor).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == expected(dict(enumerate(texts)), window)


def test_null_ids_come_last_and_rows_of_one_id_keep_their_words(spark):
    text = prose(1, 60)
    got = S.remove_repeats(documents(spark, [text, text, text, text + "more"], ids=[None, 4, 4, 4])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 60), (4, 0), (4, 0), (4, 0)]
    assert S.remove_repeats(documents(spark, [])).count() == 0


def test_different_texts_of_one_id_lose_what_an_earlier_document_has(spark):
    passage, shared = prose(1, 70), prose(2, 70)
    texts = [passage + prose(3, 60), passage + shared + prose(4, 60), passage + shared + prose(5, 60)]
    for later in (None, 7):
        got = S.remove_repeats(documents(spark, texts, ids=[1, later, later])).collect()
        assert sorted(r.n_removed for r in got) == [0, 70, 70]
