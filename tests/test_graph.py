"""Connected components against a union-find on made-up links."""

import random

from ledgerlens.operators import graph as G


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = {}
    for n, link in edges:
        find(n)
        by_link.setdefault(link, []).append(n)
    for nodes in by_link.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for n in parent:
        comps.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comps.values() for n in members}


def test_components_match_union_find(spark):
    rnd = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), f"l{rnd.randrange(90)}") for _ in range(150)]
    edges += [(nodes[i], f"chain{i}") for i in range(30)] + [(nodes[i + 1], f"chain{i}") for i in range(30)]
    df = spark.createDataFrame(edges, "node string, link string")
    got = {r.node: r.component for r in G.connected_components(df).collect()}
    assert got == _union_find(edges)
    groups = G.groups_of_at_least(G.connected_components(df), "node", 2).collect()
    sizes = {}
    for n, c in _union_find(edges).items():
        sizes[c] = sizes.get(c, 0) + 1
    assert {(r.node, r.group_id, r.group_size) for r in groups} == \
        {(n, c, sizes[c]) for n, c in _union_find(edges).items() if sizes[c] >= 2}


def test_shared_contact_groups_on_exports(spark, sf001):
    import json

    from ledgerlens import jobs

    edges = []
    for row in spark.read.parquet(f"{sf001}/users.parquet").select("data").collect():
        try:
            doc = json.loads(row.data) if row.data else None
        except ValueError:
            continue
        if not isinstance(doc, dict) or doc.get("id") is None:
            continue
        card = doc.get("business_card")
        mobile = card.get("mobile_no") if isinstance(card, dict) else None
        token = doc.get("fcm_token")
        if isinstance(mobile, str) and mobile:
            edges.append((doc["id"], "m:" + mobile))
        if isinstance(token, str) and token:
            edges.append((doc["id"], "t:" + token))
    comp = _union_find(edges)
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    expected = {(n, c, sizes[c]) for n, c in comp.items() if sizes[c] >= 2}
    got = {(r.user_id, r.group_id, r.group_size) for r in jobs.shared_contact_groups(spark, sf001).collect()}
    assert got == expected and expected
