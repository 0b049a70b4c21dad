"""Near duplicates against brute force over all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from shelfline.llm.components import components
from shelfline.llm.simhash import close_pairs, fingerprint, near_duplicates


def brute_force_roots(nodes, edges):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def test_fingerprint_takes_the_majority_of_each_bit():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c", "b c é", "c é d", "a b c")]
    text = "A b\tC  É d".replace("É", "é")
    want = sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes[:3]) > 3)
    assert fingerprint(text) == signed(want)
    assert fingerprint("One word") == signed(xxhash.xxh64_intdigest("one word", 42))
    assert fingerprint("") == fingerprint(" \n") == 0


@pytest.mark.parametrize("distance", [1, 3])
def test_close_pairs(spark, distance):
    rng = random.Random(distance)
    values = {0, (1 << 64) - 1}
    for _ in range(60):
        at = rng.getrandbits(64)
        values.add(at)
        for _ in range(rng.randint(0, 5)):
            for bit in rng.sample(range(64), rng.randint(1, 3)):
                at ^= 1 << bit
            values.add(at)
    rows = sorted(map(signed, values))
    want = {(a, b) for a in rows for b in rows if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= distance}
    got = close_pairs(spark.createDataFrame([(v,) for v in rows * 2], "fingerprint long"), distance).collect()
    assert sorted(map(tuple, got)) == sorted(want) and want


def test_components(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(60)] + [(7, 7), (3, 2)]
    edges += [(rng.randint(200, 300), rng.randint(200, 300)) for _ in range(60)]
    rng.shuffle(edges)
    want = brute_force_roots({n for e in edges for n in e}, edges)
    got = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {n: r for n, r in want.items() if n != r}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates(spark, docs):
    rng = random.Random(9)
    base = [f"w{rng.randint(0, 10**6)}" for _ in range(400)]
    edited = base[:200] + ["changed"] + base[201:]
    table = docs("other text here entirely", " ".join(base), None, " ".join(edited), " ".join(base).upper(), "", " ")
    rows = {r.doc_id: r for r in near_duplicates(table).collect()}
    assert [rows[i].component_id for i in range(7)] == [0, 1, 2, 1, 1, 2, 2]
    assert near_duplicates(table.limit(0)).count() == 0
