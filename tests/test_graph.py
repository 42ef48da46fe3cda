"""Connected components against a union-find brute force."""

from __future__ import annotations

from quarry.operators.graph import vin_user_components


def brute_force(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        parent[find(("u", u))] = find(("v", v))
    comps = {}
    for node in list(parent):
        comps.setdefault(find(node), []).append(node)
    out = {}
    for members in comps.values():
        vins = sorted({m[1] for m in members if m[0] == "v"}, key=lambda s: s.encode())
        users = {m[1] for m in members if m[0] == "u"}
        for v in vins:
            out[v] = (vins[0], len(vins), len(users))
    return out


def test_components_small(spark):
    edges = [("u1", "b"), ("u1", "c"), ("u2", "c"), ("u2", "a"), ("u3", "z"), ("u4", "Z"), ("u4", "z"),
             ("u5", "y"), ("u1", "b")]
    df = spark.createDataFrame(edges + [("u6", None)], "user_id string, vin string")
    got = {r.vin: (r.component, r.vins_in_component, r.users_in_component)
           for r in vin_user_components(df).collect()}
    assert got == brute_force(edges)


def test_components_on_log(spark, small_tables):
    from quarry.operators.events import parse_event_log
    events = parse_event_log(spark.read.parquet(f"{small_tables}/event_log.parquet")).select("user_id", "vin")
    edges = [(r.user_id, r.vin) for r in events.collect() if r.vin is not None]
    got = {r.vin: (r.component, r.vins_in_component, r.users_in_component)
           for r in vin_user_components(events).collect()}
    assert got == brute_force(edges)


def test_long_chains_form_one_component(spark):
    chain = [(f"u{i}", f"v{(i * 211) % 500:03d}") for i in range(500)]
    chain += [(f"u{i}", f"v{((i + 1) * 211) % 500:03d}") for i in range(499)]
    got = vin_user_components(spark.createDataFrame(chain, "user_id string, vin string")).collect()
    assert {tuple(r)[1:] for r in got} == {("v000", 500, 500)} and len(got) == 500


def test_standing_is_close_to_the_dense_solution(spark):
    import random
    import numpy as np
    from quarry.operators.graph import standing
    draw = random.Random(1)
    links = {(f"n{draw.randrange(40)}", f"n{int(60 * draw.random() ** 3)}"): draw.randrange(1, 9) for _ in range(200)}
    links |= {("x", "x"): 2, ("y", "z"): 1, ("z", "y"): 5}  # a node of its own and a closed circle
    rows = standing(spark.createDataFrame([(*k, v) for k, v in links.items()], "sender string, recipient string, weight long")).collect()
    place = {r.node: i for i, r in enumerate(rows)}
    assert place.keys() == {node for pair in links for node in pair}
    n, passed = len(place), np.zeros((len(place), len(place)))
    for (sender, recipient), weight in links.items():
        passed[place[recipient], place[sender]] = weight
    sent = passed.sum(axis=0)
    exact = np.linalg.solve(np.eye(n) - 0.85 * np.where(sent > 0, passed / np.maximum(sent, 1), 1 / n), np.full(n, 0.15 / n))
    assert np.allclose([r.score for r in rows], exact, rtol=1e-3, atol=0)
    assert [r.senders for r in rows] == (passed > 0).sum(axis=1).tolist()
    assert standing(spark.createDataFrame([], "sender string, recipient string, weight long")).count() == 0


def test_rounds_of_standing_move_numbers_only(spark, monkeypatch):
    from quarry.operators import graph
    moved, materialize = [], graph.materialize
    monkeypatch.setattr(graph, "materialize", lambda df: moved.append(df.dtypes) or materialize(df))
    graph.standing(spark.createDataFrame([("a", "b", 1), ("b", "a", 2)], "sender string, recipient string, weight long"))
    rounds = [types for types in moved if {"share", "gain"} & {name for name, _ in types}]
    assert rounds and all(kind in ("bigint", "double") for types in rounds for _, kind in types)
