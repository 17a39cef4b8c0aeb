import random

import numpy as np
import pytest

from ledgerlens.llm import periodic_runs as P
from ledgerlens.llm import suffix_tree as S
from tests.llm.rows import ODD_TEXTS, documents, prose, words_of


def expected(words: list, least: int, repeats: int) -> list:
    """All runs, by trying every period at every place."""
    runs = set()
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(least, repeats * q) and not any(s <= i and i + j - i + q <= s + n and q % p == 0 for s, n, p in runs):
                runs.add((i, j - i + q, q))
            i = max(j, i + 1)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse(words: list, runs: list) -> str:
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_suffixes_are_ranked_and_agree_as_far_as_the_text_does():
    draw = random.Random(3)
    for _ in range(200):
        text = [draw.randint(1, 3) for _ in range(draw.randint(1, 40))] + [0]
        rank, shared = S.SuffixTree(text).tour(np.arange(4))
        order = sorted(range(len(text)), key=lambda i: text[i:])
        assert rank[order].tolist() == list(range(len(text)))
        a, b = np.array([(i, j) for i in range(len(text)) for j in range(len(text)) if i != j]).reshape(-1, 2).T
        want = [next(k for k in range(len(text)) if text[i + k] != text[j + k]) for i, j in zip(a.tolist(), b.tolist())]
        assert S.common_length(rank, shared, a, b).tolist() == want


@pytest.mark.parametrize("least, repeats", [(6, 4), (2, 2), (10, 3)])
def test_runs_match_a_trial_of_all_periods(spark, least, repeats):
    draw = random.Random(least)
    texts = ODD_TEXTS + ["a " * 50, "a b " * 20 + "a", prose(1, 300), (prose(2, 37) + " ") * 5, prose(3, 20) + "x y z " * 9 + prose(4, 20)]
    texts += [" ".join(draw.choice("ab") for _ in range(draw.randint(1, 60))) for _ in range(60)]
    texts += ["".join(draw.choice(["a b c ", "a a ", "b ", "a b "]) * draw.randint(1, 6) for _ in range(12)) for _ in range(30)]
    got = {r.doc_id: r for r in P.find_runs(documents(spark, texts), least=least, repeats=repeats).collect()}
    for i, text in enumerate(texts):
        words = words_of(text)
        runs = expected(words, least, repeats)
        assert (got[i].n_words, [tuple(r) for r in got[i].runs], got[i].collapsed) == (len(words), runs, collapse(words, runs))


def test_repeated_rows_null_ids_and_a_long_text(spark):
    text = "so it goes " * 60_000
    got = P.find_runs(documents(spark, [text, "a " * 6, "a " * 6], ids=[None, 1, 1])).collect()
    assert sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in got) == \
        [(0, [(0, 180_000, 3)], "so it goes"), (1, [(0, 6, 1)], "a"), (1, [(0, 6, 1)], "a")]
    assert P.find_runs(documents(spark, [])).count() == 0
