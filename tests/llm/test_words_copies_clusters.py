"""Spelling variants, exact copies and clusters against plain definitions."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from adlens.llm.centroids import LIMIT, cluster, draw_centroids, squared_distances, whole_vectors
from adlens.llm.exact_copies import assign_slots, digests, find_slots, groups, look_up, mark_copies, remember
from adlens.llm.spelling import spelling_groups, words


def one_edit(a, b):
    shorter, longer = sorted((a, b), key=len)
    cut = {longer[:i] + longer[i + 1 :] for i in range(len(longer))}
    if len(shorter) < len(longer):
        return shorter in cut
    return a != b and sum(x != y for x, y in zip(a, b)) == 1


def test_words_are_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Ça VÀ-t'il × 2×2 x1y漢z", "clash"), (2, None, ""), (3, "", ""), (None, "A", "")], "doc_id long, text string, word string")
    assert Counter(map(tuple, words(docs).collect())) == Counter([(None, "a"), *[(1, w) for w in "Ça vÀ t il × × x y z".split()]])


def test_spelling_variants_like_brute_force(spark):
    draw = random.Random(7)
    stems = ["".join(draw.choices("abé", k=draw.randrange(5, 9))) for _ in range(60)] + ["aaaaa", "aaaaaa", "aaaaaaa", "ababab", "bababa"]
    counts = {stem: draw.choice([3, 4, 6, 13, 30, 70]) for stem in stems}
    for stem in stems[:40]:
        at = draw.randrange(len(stem))
        counts.setdefault(stem[:at] + draw.choice(["", "c", "aé"]) + stem[at + 1 :], draw.randrange(1, 9))
    rows = [(word,) for word, n in counts.items() for _ in range(n)] + [(None,), ("shrt",), ("shrt",), ("shrt",)]
    found = {r.word: tuple(r)[1:] for r in spelling_groups(spark.createDataFrame(rows, "word string")).collect()}

    kept = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: sorted((other for other in kept if one_edit(word, other)), key=lambda other: (-kept[other], other)) for word in kept}
    form = {word: near[word][0] if near[word] and kept[near[word][0]] >= 2 * n else None for word, n in kept.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    assert sum(map(bool, form.values())) > 20
    assert found == {word: (form[word], root(word), n, len(near[word]), kept.get(form[word])) for word, n in kept.items()}
    assert spelling_groups(spark.createDataFrame([], "word string")).count() == 0


def test_words_are_not_joined_through_broadcasts(spark):
    plan = spelling_groups(spark.createDataFrame([("words",)] * 9 + [("wards",)] * 3, "word string"))
    assert "BroadcastHashJoin" not in plan._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("size", [0, 1, 2, 5000])
def test_slots_have_no_gaps(size):
    own = np.random.default_rng(size).integers(0, 256, (size, 32), np.uint8)
    levels, slots = assign_slots(own)
    assert sorted(slots) == list(range(size)) and (find_slots(levels, own) == slots).all()


def test_lookup_compares_whole_digests(spark):
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    memory = remember(groups(digests(frame([(i, f"text {i % 300}") for i in range(900)]))))
    found = look_up(groups(digests(frame([(i, f"text {i}") for i in range(200, 5000)]))), memory).collect()
    known = {r.keep_id: (r.known_id, r.known_size) for r in found if r.known_id is not None}
    assert len(found) == 4800 and known == {i: (i + 600, 3) for i in range(200, 300)}


def test_exact_copies(spark):
    texts = ["a", "a ", "A", None, "", "é", "é", "long " * 50_000, *["hot"] * 700, *[f"own {i}" for i in range(900)], "a", "own 5", "é"]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(None, "a", ""), (None, "nameless", ""), (None, "nameless", ""), (2, "A", "")]
    held = defaultdict(list)
    for doc_id, text, _ in rows:
        held[text or ""].append(doc_id)
    wanted = Counter()
    for text, ids in held.items():
        keep = max((i for i in ids if i is not None), default=None)
        wanted.update((i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).digest()) for i in ids)
    seen = digests(spark.createDataFrame(rows, "doc_id long, text string, digest string"))
    for older in ("doc_id < 900", "false", "true"):
        marked = mark_copies(seen.where(older), seen.where(f"not coalesce({older}, false)"))
        if older == "doc_id < 900":
            assert Counter(tuple(r)[:4] + (bytes(r.digest),) for r in marked.collect()) == wanted
        else:
            assert marked.where("group_size > 600").count() == 700


def plain_clusters(vectors, centroids, rounds):
    for left in range(rounds, -1, -1):
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if left:
            centroids = np.array([vectors[nearest == i].sum(axis=0) // (nearest == i).sum() if (nearest == i).any() else c for i, c in enumerate(centroids)])
    return nearest, distances.min(axis=1), centroids


@pytest.mark.parametrize("spread", [3, 1000])
def test_clusters_equal_plain_k_means(spark, spread):
    draw = np.random.default_rng(spread)
    vectors = np.concatenate([draw.integers(-spread, spread, (600, 4)) + 2 * spread * draw.integers(0, 4, (600, 1)), np.zeros((300, 4), np.int64)])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<int>")
    first = draw_centroids(table, 12, seed=1)
    found, last = cluster(table, first, rounds=6)
    nearest, distances, centroids = plain_clusters(vectors, first, 6)
    rows = found.orderBy("vec_id").collect()
    assert [r.cluster for r in rows] == nearest.tolist() and [r.distance for r in rows] == distances.tolist() and (last == centroids).all()


def test_odd_vectors(spark):
    rows = [(1, [0.5, -0.001]), (2, [float("nan"), 0.0]), (3, [None, 0.0]), (4, None), (5, [1.0]), (6, [float("-inf"), 1.0]), (7, [1e30, 0.0]), (None, [0.0, 0.0]), (8, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    kept = whole_vectors(table, width=2)
    assert [tuple(r) for r in kept.collect()] == [(1, [128, -1])]
    assert [tuple(r) for r in cluster(kept, draw_centroids(kept, 3, seed=1), 2)[0].collect()] == [(1, 0, 0)]
    none = kept.limit(0)
    assert cluster(none, draw_centroids(none, 3, seed=1), 2)[0].count() == 0
    far = np.array([[LIMIT - 1] * 64, [1 - LIMIT] * 64])
    assert squared_distances(far, far).tolist() == [[0, 64 * (2 * LIMIT - 2) ** 2], [64 * (2 * LIMIT - 2) ** 2, 0]]
