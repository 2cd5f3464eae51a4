"""Account groups against a plain union-find, on accounts and addresses made up for the tests."""

import random

from refundlens.operators.accounts import GUEST_ACCOUNT, account_groups
from refundlens.operators.components import connected_components


def _brute_force(customers, orders):
    root = {c: c for c, *_ in customers + orders}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    owner = {}
    for c, ip, *_ in customers + orders:
        if ip and ip.strip() and c != GUEST_ACCOUNT:
            a, b = sorted((find(c), find(owner.setdefault(ip, c))))
            root[b] = a
    group = {c: find(c) for c in root}
    bad = {c for c, _, fraudster in customers if fraudster}
    return {(c, g, sum(x == g for x in group.values()), sum(group[x] == g for x in bad)) for c, g in group.items()}


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    ids = [f"C{k:03}" for k in range(300)]
    rng.shuffle(ids)
    chain = [(ids[k], f"chain {k + d}") for k in range(60) for d in (0, 1)]
    busy = [(c, "shared proxy") for c in ids[100:180]]
    loose = [(c, rng.choice([None, "", " \t", f"10.0.0.{rng.randrange(90)}", f"10.0.0.{rng.randrange(90)} "])) for c in ids[180:]]
    guest = [(GUEST_ACCOUNT, ip) for _, ip in chain + busy]
    customers = [(c, ip, rng.choice([True, False, None])) for c, ip in busy + loose] + [(GUEST_ACCOUNT, None, None)]
    customers += customers[:20]
    orders = chain + guest + [(rng.choice(ids[180:]), f"10.0.0.{k}") for k in range(40)] * 2
    got = account_groups(spark.createDataFrame(customers, "customer_id string, ip_address string, is_fraudster boolean"),
                         spark.createDataFrame(orders, "customer_id string, ip_address string")).collect()
    assert len(got) == len({r[0] for r in got})
    assert set(map(tuple, got)) == _brute_force(customers, orders)


def test_rounds_grow_slowly_with_a_chain(spark, monkeypatch):
    from refundlens.operators import components

    rounds = []
    step = components._larger_to_smallest
    monkeypatch.setattr(components, "_larger_to_smallest", lambda e: rounds.append(1) or step(e))
    edges = spark.createDataFrame([(k, k + 1) for k in range(500)] + [(None, 3), (900, 900)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == dict.fromkeys(range(501), 0)
    assert len(rounds) <= 12


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
