import random

import numpy as np

from adlens.llm.components import connected_components
from adlens.llm.simhash import bucket_links, fingerprint, near_duplicates

SCHEMA = "doc_id long, text string, bits string"


def components(nodes, links):
    lowest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


def close_pairs(prints, limit=4):
    ids = list(prints)
    return [(a, b) for i, a in enumerate(ids) for b in ids[i + 1 :] if (prints[a] ^ prints[b]).bit_count() <= limit]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 199)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    known = [(a, b) for a, b in links if a is not None and a != b]
    assert {r.node: r.component for r in found.collect()} == components({n for pair in known for n in pair}, known)


def test_bucket_links_connect_what_all_pairs_do():
    draw = random.Random(3)
    seeds = [draw.getrandbits(64) for _ in range(20)]
    bits = {s ^ sum(1 << draw.randrange(64) for _ in range(draw.randrange(6))) & (2**64 - 1) for s in seeds for _ in range(60)}
    a, b = bucket_links(np.array(sorted(bits), np.uint64), 4)
    found = components(bits, list(zip(a.tolist(), b.tolist())))
    assert found == components(bits, close_pairs({x: x for x in bits}))


def test_near_duplicates_of_odd_rows(spark):
    draw = random.Random(5)
    text = [str(draw.randrange(10**6)) for _ in range(400)]
    rows = [(10, " ".join(text)), (11, " ".join(text).upper()), (12, " ".join(text[:-1])), (9, " ".join(text[1:])), (20, None), (21, ""), (22, " \n"),
            (30, "one"), (31, "other words here"), (30, "one"), (None, "one"), (40, "long " * 50_000)]
    rows += [(100 + i, " ".join(text[: 200 + i] + text[210 + i :])) for i in range(60)]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA)
    prints = {i: fingerprint((t or "").encode(), 4) for i, t in rows if i is not None}
    wanted = components(prints, close_pairs(prints))
    for bucket_rows in (20_000, 40):  # small buckets are divided further
        found = near_duplicates(docs, 4, 4, bucket_rows).collect()
        assert len(found) == len(rows)
        assert {r.doc_id: r.component_id for r in found} == {**wanted, None: None}
        assert all(int(r.fingerprint, 16) == prints[r.doc_id] for r in found if r.doc_id is not None)
    assert near_duplicates(docs.limit(0)).count() == 0
