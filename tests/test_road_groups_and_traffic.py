"""Mutual reachability and traffic against plain versions on random graphs."""

import random

import pytest

import oracle
from quarry.operators.components import mutually_reachable


def reachable(edges, start):
    seen, stack = {start}, [start]
    while stack:
        for b in edges.get(stack.pop(), ()):
            if b not in seen:
                seen.add(b)
                stack.append(b)
    return seen


@pytest.mark.parametrize("seed, n, m", [(0, 40, 60), (1, 60, 70), (2, 30, 0)])
def test_groups_match_search_from_every_node(spark, seed, n, m):
    rnd = random.Random(seed)
    pairs = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(m)] + [(k, k + 1) for k in range(0, n - 1, 7)] + [(k + 1, k) for k in range(0, n - 1, 7)]
    out = {}
    for a, b in pairs:
        out.setdefault(a, set()).add(b)
    reach = {v: reachable(out, v) for v in range(n)}
    groups = {v: [u for u in reach[v] if v in reach[u]] for v in range(n)}
    nodes = spark.createDataFrame([(v,) for v in [*range(n), 3]], "node long")
    edges = spark.createDataFrame(pairs + pairs[:3], "src long, dst long")
    got = {r["node"]: (r["group_node"], r["n_nodes"]) for r in mutually_reachable(nodes, edges).collect()}
    assert got == {v: (min(g), len(g)) for v, g in groups.items()}


def test_long_two_way_road_takes_few_steps(spark):
    # the smallest node is at one end, and every other node has a smaller one on its far side
    n, context = 150, spark.sparkContext
    road = [0, *range(n - 1, 0, -1)]
    ways = [*zip(road, road[1:]), *zip(road[1:], road)]
    nodes, edges = spark.createDataFrame([(v,) for v in road], "node long"), spark.createDataFrame(ways, "src long, dst long")
    context.setJobGroup("long-road", "groups of one long road")
    try:
        got = mutually_reachable(nodes, edges).collect()
        jobs = len(context.statusTracker().getJobIdsForGroup("long-road"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert {tuple(r) for r in got} == {(v, 0, n) for v in road} and jobs < n
