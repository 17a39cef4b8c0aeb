import re

import numpy as np
import xxhash

from ledgerlens.llm import simhash
from tests.llm.rows import ODD_TEXTS, documents, prose


def fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict) -> dict:
    """Smallest id reachable over fingerprints within three bits, by comparing all pairs."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if label[j] < label[i] and (prints[i] ^ prints[j]).bit_count() <= 3:
                    label[i], changed = label[j], True
    return label


def test_groups_match_a_comparison_of_all_pairs(spark):
    texts = ODD_TEXTS + [prose(i, 60 + i) for i in range(10)]
    texts += [t + " tail" for t in texts[-6:]] + [prose(3, 900).replace("w1 ", "w2 ", k) for k in range(12)] + [prose(3, 900)] * 3
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = {i: fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == components(prints)


def test_links_connect_everything_within_three_bits(spark):
    draw = np.random.default_rng(5)
    centres = draw.integers(0, 1 << 63, 40, dtype=np.uint64)
    values = set(centres.tolist())
    for c in centres.tolist():
        for _ in range(12):
            for b in draw.integers(0, 64, draw.integers(1, 6)).tolist():
                c ^= 1 << b
            values.add(c)
    values = sorted(values)
    frame = spark.createDataFrame([(int(np.uint64(v).astype(np.int64)),) for v in values], "print bigint")
    links = [(a % (1 << 64), b % (1 << 64)) for a, b in simhash.near_links(frame).collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    label = {v: v for v in values}
    for _ in values:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert label == components({v: v for v in values})


def test_large_groups_are_split_without_losing_a_link():
    draw = np.random.default_rng(8)
    for side in (0, 1):
        other = np.unique(draw.integers(0, 1 << 32, 60)[:, None] ^ np.bitwise_or.reduce(1 << draw.integers(0, 32, (60, 6, 3)), axis=2))
        prints = np.sort((other << (32 * (1 - side))) | (5 << (32 * side)))
        anchors = np.full(len(prints), 10 + side)
        labels = []
        for most in (20, 10_000):
            label = {p: p for p in prints.tolist()}
            links = list(zip(*(x.tolist() for x in simhash.link_groups(*simhash.split_groups(anchors, prints, most)))))
            for _ in range(len(other)):
                for a, b in links:
                    label[a] = label[b] = min(label[a], label[b])
            labels.append(label)
        assert labels[0] == labels[1] and len(set(labels[0].values())) < len(prints)


def test_every_word_is_within_two_bits_of_its_anchors():
    half = np.random.default_rng(1).integers(0, 1 << 31, 200)
    place, anchor = simhash.anchors_near(half)
    assert (np.bitwise_count(half[place] ^ anchor) <= 2).all()
    assert set(np.bincount(place)) <= {1, 16}


def test_one_document_of_each_group_stays_with_all_columns(spark):
    docs = documents(spark, [prose(1, 300), prose(1, 300), prose(2, 300), "", None], ids=[5, 3, 4, None, 9])
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 9]


def test_one_row_stays_where_ids_are_missing_or_repeated(spark):
    near = prose(3, 900)
    texts = [near, near.replace("w1 ", "w2 ", 1), near, prose(1, 300), prose(1, 300), prose(2, 300)]
    kept = simhash.keep_one_per_group(documents(spark, texts, ids=[None, None, None, 4, 4, 4])).collect()
    assert sorted((r.doc_id or 0, r.text == texts[5]) for r in kept) == [(0, False), (4, False), (4, True)]


def test_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, [])).count() == 0
