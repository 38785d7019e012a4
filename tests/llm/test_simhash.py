"""Fingerprints and their groups against direct computation."""

from __future__ import annotations

import random

import xxhash

from pitwall.llm.simhash import links, near_duplicates


def _pairs(values, distance):
    return {(a, b) for a in values for b in values if a != b and ((a ^ b) & (2**64 - 1)).bit_count() <= distance}


def test_links_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    signed = lambda x: x - 2**64 if x >> 63 else x
    values = set()
    for _ in range(60):
        base = rng.getrandbits(64)
        values |= {base} | {base ^ sum(1 << i for i in rng.sample(range(64), rng.randrange(1, 7))) for _ in range(8)}
    values = {signed(x) for x in values | {0, 2**64 - 1, 1, 7, 2**63}}
    df = spark.createDataFrame([(x,) for x in values], "f long")
    for distance in (1, 3, 5):
        assert {tuple(r) for r in links(df, distance).collect()} == _pairs(values, distance)


def test_groups_of_documents(spark):
    rng = random.Random(4)
    text = " ".join(rng.choices([f"w{i}" for i in range(500)], k=400))
    docs = [(7, text), (3, text.upper()), (9, text.replace(" ", "\n ")), (1, "other words here now"), (4, None), (6, ""), (5, " \t"), (7, text), (None, text), (8, "two words")]
    got = near_duplicates(spark.createDataFrame([(*x, 0) for x in docs], "doc_id long, text string, component long")).collect()
    groups = {r.doc_id: r.component_id for r in got}
    assert len(got) == len(docs)
    assert groups == {7: 3, 3: 3, 9: 3, None: 3, 1: 1, 4: 4, 6: 4, 5: 4, 8: 8}
    prints = {r.doc_id: r.fingerprint for r in got}
    assert prints[8] == f"{xxhash.xxh64_intdigest(b'two words', 42):016x}" and prints[4] == "0" * 16


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
