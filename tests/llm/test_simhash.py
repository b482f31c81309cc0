"""SimHash groups against a plain version that compares all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.reference import ODD_TEXTS, lower
from ugraph.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """``{id: least linked id}`` for ``{id: fingerprint}``."""
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(prints)
    for i in ids:
        for j in ids:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= 2:
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in prints}


@pytest.fixture(scope="module")
def varied_texts():
    """Made-up prose in which documents differ from the one before by a few words."""
    rng = random.Random(3)
    texts = list(ODD_TEXTS)
    for family in range(8):
        words = [f"w{rng.randrange(500)}" for _ in range(150)]
        for _ in range(25):
            words = list(words)
            words[rng.randrange(150)] = f"w{rng.randrange(500)}"
            texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("leaf", [5, simhash.LEAF])
def test_groups_match_all_pairs(make_documents, varied_texts, leaf):
    got = simhash.group_by_fingerprint(make_documents(varied_texts), leaf).collect()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(varied_texts)}
    want = plain_groups(prints)
    assert len(set(want.values())) < len(set(prints.values()))
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {
        i: (f"{p:016x}", want[i]) for i, p in prints.items()}
    assert len(got) == len(varied_texts)


def test_rows_without_texts_or_ids(spark):
    schema = "doc_id long, text string, component_id string, place int"
    assert simhash.group_by_fingerprint(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "a b c", "x", 1), (7, "a b c", "x", 1), (7, "a b c", None, None), (4, None, "x", 1), (None, "z", "x", 1)]
    got = simhash.group_by_fingerprint(spark.createDataFrame(rows, schema)).collect()
    assert sorted((str(r["doc_id"]), str(r["component_id"])) for r in got) == [
        ("4", "4"), ("7", "7"), ("7", "7"), ("None", "7"), ("None", "None")]


def test_index_finds_what_a_scan_finds():
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 1 << 63, 40, np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (3, 3000)).astype(np.uint64)
    points = np.unique(centres[rng.integers(0, 40, 3000)] ^ flips[0] ^ flips[1] ^ flips[2])
    points = simhash.at_place(np.sort(simhash.gray_place(points)))
    index = simhash.GrayIndex(points, np.full(len(points), 0xFFFFFFFFFFFFFFFF, np.uint64))
    got = {(int(q), int(n)) for qs, ns in index.search(points) for q, n in zip(qs, ns)}
    near = np.bitwise_count(points[:, None] ^ points[None, :]) <= 2
    assert got == set(zip(*(x.tolist() for x in np.nonzero(near))))
    assert np.array_equal(simhash.at_place(simhash.gray_place(points)), points)
