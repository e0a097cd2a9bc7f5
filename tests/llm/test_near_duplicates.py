import random
import tracemalloc
from collections import defaultdict

import numpy as np

from tests.llm.samples import by_id, documents, table
from vitalis.llm import near_duplicates as nd


def expected(rows) -> dict[int, tuple]:
    """Groups by comparing every pair of documents."""
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {k: (len(sets[k]), group[k], group[k] == k) for k in sets}


def edited_copies(n: int) -> list[tuple[int, str]]:
    """Copies of one text with up to a third of their words changed: similar to some of the others only."""
    rng = random.Random(4)
    base = [f"w{k}" for k in range(120)]
    return [(k, " ".join(f"e{rng.random()}" if rng.random() < k % 12 / 60 else w for w in base)) for k in range(n)]


def test_matches_all_pairs(spark):
    for rows in (documents(1), edited_copies(80)):
        got = by_id(nd.near_duplicates(table(spark, rows, "kept component_id bands")), "n_shingles", "component_id", "kept")
        assert got == expected(rows)


def test_blocks_around_a_hub_find_the_same_links(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", 900)
    rows = edited_copies(60)
    assert by_id(nd.near_duplicates(table(spark, rows)), "n_shingles", "component_id", "kept") == expected(rows)


def test_empty_table_and_missing_ids(spark):
    assert nd.near_duplicates(table(spark, [])).count() == 0
    got = nd.near_duplicates(table(spark, [(None, "a b c"), (None, "a b c"), (4, "a b c"), (4, "a b c")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True)] * 2 + [(4, 4, True)] * 2


def test_signature_agreement_estimates_similarity():
    rng = np.random.default_rng(0)
    a = rng.integers(0, 1 << 63, 1000, dtype=np.uint64)
    b = np.concatenate([a[:800], rng.integers(0, 1 << 63, 200, dtype=np.uint64)])
    one, two = nd.circulant_signatures(np.concatenate([a, b]), np.array([0, 1000, 2000]), 1024)
    assert abs((one == two).mean() - 800 / 1200) < 0.06


def test_components_in_a_task():
    rng = random.Random(2)
    sets = [np.unique(np.array(rng.sample(range(60), 40), np.uint64)) for _ in range(50)]
    labels = nd.similar_components(sets, 60)
    groups = defaultdict(set)
    for k, label in enumerate(labels):
        groups[label].add(k)
    for a in range(50):
        for b in range(a):
            if 100 * len(np.intersect1d(sets[a], sets[b])) >= 60 * len(np.union1d(sets[a], sets[b])):
                assert labels[a] == labels[b]
    assert all(label == min(members) for label, members in groups.items())


def test_memory_does_not_follow_the_number_of_pairs():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 62, 20, dtype=np.uint64)
    sets = [np.unique(np.append(base, rng.integers(0, 1 << 62, 2, dtype=np.uint64))) for _ in range(9000)]
    tracemalloc.start()
    try:
        labels = nd.similar_components(sets)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert not labels.any() and peak < 150 << 20


def test_components_over_several_tiles(monkeypatch):
    rng = random.Random(5)
    sets = [np.unique(np.array(rng.sample(range(60), 40), np.uint64)) for _ in range(50)]
    whole = nd.similar_components(sets, 60)
    monkeypatch.setattr(nd, "TILE_SETS", 7)
    monkeypatch.setattr(nd, "TILE_COLUMNS", 16)
    assert nd.similar_components(sets, 60).tolist() == whole.tolist()
