"""Fingerprint groups against all pairs, on texts and numbers made up for the tests."""

import numpy as np
from xxhash import xxh64_intdigest

from strata.llm import fingerprints
from strata.llm.fingerprints import fingerprint_groups, linked
from tests.llm.conftest import passage


def majority(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").translate(
        dict.fromkeys(range(9, 14), " ")).split(" ")
    words = [w for w in words if w]
    runs = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(points, bits=3):
    label = {k: k for k in points}
    for a in sorted(points):
        for b in sorted(points):
            if a < b and (points[a] ^ points[b]).bit_count() <= bits and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


def test_groups_match_all_pairs(spark, odd, empty):
    rows = [(r.doc_id, r.text) for r in odd.collect()]
    # A long text of which ever more words change, so that neighbours are close and the ends are not.
    rows += [(100 + k, passage(0, 900 - 3 * k) + " new" * k) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    points = {d: majority(t, 3) for d, t in rows if d is not None}
    group = components(points)
    assert 5 < len(set(group.values())) < len(group) - 20
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprint_groups(docs, shingle=3).collect()}
    assert got.pop(None)[1] is None
    assert got == {d: (f"{points[d]:016x}", group[d]) for d in points}
    assert fingerprint_groups(empty).count() == 0


def test_trees_find_all_close_pairs(spark, monkeypatch):
    draw = np.random.default_rng(5)
    centres = draw.integers(0, 1 << 63, 500, dtype=np.uint64)
    points = np.repeat(centres, 8)
    for _ in range(4):
        points = points ^ (np.uint64(1) << draw.integers(0, 64, len(points), dtype=np.uint64))
    points = np.unique(np.concatenate([points, draw.integers(0, 1 << 63, 2000, dtype=np.uint64)]))
    want = components(dict(enumerate(points.tolist())))
    for margin_of in (fingerprints.LEAF, 16):
        monkeypatch.setattr(fingerprints, "LEAF", margin_of)
        label = np.arange(len(points))
        for a, b in linked(points, 0, 3) + linked(points, 1, 3):
            label[label == max(label[a], label[b])] = min(label[a], label[b])
        assert label.tolist() == [want[k] for k in range(len(points))]
    # Shards keep close pairs together too.
    for half, part in enumerate(fingerprints.halves(points)):
        tree = fingerprints.plant(part[::7], 1, 16)
        together = [set(at.tolist()) for _, at in fingerprints.shards(tree, part, np.arange(len(part)), 1)]
        assert len(together) > 20 and max(map(len, together)) < len(points) / 4
        for a in range(0, len(points), 9):
            for b in np.flatnonzero(np.bitwise_count(part ^ part[a]) <= 1):
                assert any(a in s and b in s for s in together)
