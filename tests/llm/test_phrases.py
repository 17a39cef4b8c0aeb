import random
import re
from collections import Counter

import pytest

from ledgerlens.llm import phrases as P
from tests.llm.rows import ODD_TEXTS, SCHEMA, prose


def expected(rows: list, least: int, top: int, percent: int) -> list:
    """The phrases of ``(lang, text)`` rows, counted one by one."""
    result, rows = [], [("und" if lang is None else lang, text) for lang, text in rows]
    for lang in {r[0] for r in rows}:
        count, n = Counter(), 0
        for _, text in (r for r in rows if r[0] == lang):
            text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
                words = re.findall(r"[^\x20\x09]+", piece)
                n += len(words)
                count.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
        found = []
        for phrase, a in count.items():
            if len(phrase) < 2 or a < least:
                continue
            if len(phrase) == 2 and any(len(t) == 3 and b >= least and phrase in (t[:2], t[1:]) and 100 * b >= percent * a for t, b in count.items()):
                continue
            score, k = min((1_000_000 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        result += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(result)


@pytest.mark.parametrize("least, top, percent, busy", [(10, 2000, 50, 1 / 512), (2, 7, 80, 1 / 512), (3, 2000, 50, 1e-4), (10, 2000, 50, 2)])
def test_phrases_match_a_count_of_every_phrase(spark, monkeypatch, least, top, percent, busy):
    monkeypatch.setattr(P, "_BUSY_SHARE", busy)  # which nodes are spread makes no difference
    draw = random.Random(5)
    ends = [" ", " ", " ", " ", "  ", "\t", ". ", ", ", "\n", "!", "\r\n"]
    texts = ["".join(draw.choice(["New", "york", "city", "the", "of", "é", "a", "b"]) + draw.choice(ends) for _ in range(draw.randint(0, 80))) for _ in range(60)]
    texts += ODD_TEXTS + [prose(i, 200, vocabulary=30) for i in range(10)] + ["over the moon. "] * 12 + ["one two three four"] * 11
    rows = [(draw.choice(["en", "de", "x y", "", "a language with quite a long name, longer than most of them are\n", None]), t) for t in texts]
    docs = spark.createDataFrame([(i, t, lang, None, None) for i, (lang, t) in enumerate(rows)], SCHEMA).repartition(3)
    got = P.mine_phrases(docs, least=least, top=top, covered_percent=percent)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, least, top, percent)


def test_long_texts_and_empty_tables(spark):
    text = "once upon a time. " * 100_000
    got = P.mine_phrases(spark.createDataFrame([(1, text, "en", None, None)] * 2, SCHEMA)).collect()
    assert [(r.phrase, r.a, r.l, r.r, r.n, r.score) for r in sorted(got, key=lambda r: r["rank"])] == \
        [("once upon a", 200_000, 200_000, 200_000, 800_000, 1_000_000), ("upon a time", 200_000, 200_000, 200_000, 800_000, 1_000_000)]
    assert P.mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
    assert P.mine_phrases(spark.createDataFrame([(1, None, None, None, None), (2, "", "en", None, None)], SCHEMA)).count() == 0
