"""Graph queries against brute-force Python versions on small tables."""

import re
from collections import defaultdict

import random

import pytest

from salespulse.plans import graphs as G

from .conftest import dataset, duck

LATEST = """SELECT * FROM post_archive
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1"""


def latest_posts(d):
    return duck(d).execute(f'SELECT id, retweeted_status.id, "user".id, "user".screen_name, full_text '
                           f'FROM ({LATEST})').fetchall()


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_chain_roots_brute_force(spark, which):
    d = dataset(which)
    posts = latest_posts(d)
    parent = {p[0]: p[1] for p in posts}
    want = {}
    for pid, par, *_ in posts:
        if par is None:
            continue
        seen, cur, depth = {pid}, par, 1
        while cur in parent and parent[cur] is not None:
            if cur in seen:
                cur = None
                break
            seen.add(cur)
            cur, depth = parent[cur], depth + 1
        if cur is None or cur in seen:
            want[pid] = (None, None, False)
        else:
            want[pid] = (cur, depth, cur in parent)
    got = {r["id"]: (r["root_id"], r["depth"], r["root_in_archive"])
           for r in G.repost_chain_roots(spark, d).collect()}
    assert got == want


def _mentions(text):
    out = []
    for m in re.finditer(r"@([A-Za-z0-9_]+)", text or ""):
        start = m.start()
        if start > 0 and (text[start - 1].isalnum() or text[start - 1] == "_"):
            continue
        out.append(m.group(1).lower())
    return out


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_components_brute_force(spark, which):
    d = dataset(which)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, _, _, handle, text in latest_posts(d):
        if handle is None:
            continue
        a = find(handle.lower())
        for m in _mentions(text):
            b = find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
                a = find(handle.lower())
    groups = defaultdict(list)
    for h in list(parent):
        groups[find(h)].append(h)
    want = {h: min(members) for members in groups.values() for h in members}
    got = {r["handle"]: r["component"] for r in G.mention_graph_components(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_pagerank_brute_force(spark, which):
    d = dataset(which)
    posts = latest_posts(d)
    author = {p[0]: p[2] for p in posts}
    nodes = sorted(set(author.values()))
    w = defaultdict(float)
    for pid, par, uid, *_ in posts:
        if par is not None and par in author:
            w[(uid, author[par])] += 1
    out = defaultdict(float)
    for (u, _), x in w.items():
        out[u] += x
    n = len(nodes)
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(500):
        dangling = sum(rank[v] for v in nodes if out[v] == 0)
        nxt = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for (u, v), x in w.items():
            nxt[v] += 0.85 * rank[u] * x / out[u]
        rank = nxt
    got = {r["user_id"]: r["rank"] for r in G.author_repost_rank(spark, d).collect()}
    assert set(got) == set(rank)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert got[v] == pytest.approx(rank[v], rel=1e-6)


def test_long_shuffled_chain_is_one_component(spark):
    from salespulse.operators.graph import connected_components
    names = [f"n{i}" for i in range(2000)]
    random.Random(1).shuffle(names)
    edges = spark.createDataFrame(list(zip(names, names[1:])), "src string, dst string")
    found = connected_components(spark.createDataFrame([(n,) for n in [*names, "z"]], "node string"), edges).collect()
    assert {r["component"] for r in found if r["node"] != "z"} == {"n0"} and len(found) == 2001


def test_repost_cycle_survives_many_rounds(spark):
    from salespulse.operators.graph import chain_roots
    links = spark.createDataFrame([(1, 2), (2, 1), (3, None), (4, 3), (5, 4)], "id long, parent long")
    found = {r["id"]: (r["root_id"], r["depth"]) for r in chain_roots(links, max_rounds=33).collect()}
    assert found == {1: (None, None), 2: (None, None), 4: (3, 1), 5: (3, 2)}


def test_pagerank_reports_missing_convergence(spark):
    from salespulse.operators.graph import pagerank
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 1, 1.0), (3, 1, 1.0)], "src long, dst long, weight double")
    with pytest.raises(RuntimeError):
        pagerank(spark.range(1, 4).toDF("node"), edges, damping=0.999, max_rounds=3)


def test_pagerank_keeps_ranks_off_the_driver(spark, monkeypatch):
    from salespulse.operators import graph
    plans = []
    monkeypatch.setattr(graph, "cut_lineage", lambda df, own=graph.cut_lineage: plans.append(
        df._jdf.queryExecution().executedPlan().toString()) or own(df))
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 1, 1.0), (3, 1, 1.0)], "src long, dst long, weight double")
    ranks = graph.pagerank(spark.range(1, 4).toDF("node"), edges, tol=1e-2)
    assert ranks.count() == 3 and len(plans) > 2 and not any("Broadcast" in p for p in plans[2:])
