"""Fingerprints and their groups against plain computations over all pairs."""

import random

import numpy as np
import pytest
import xxhash

from sitescore.llm import fingerprints


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int]) -> dict[int, int]:
    label = {i: i for i in prints}
    while True:
        new = {i: min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
        if new == label:
            return label
        label = new


def scattered(seed: int, groups: int, members: int) -> list[int]:
    """Fingerprints in groups whose members differ from each other in a few bits."""
    rng = random.Random(seed)
    out = set()
    for _ in range(groups):
        centre = rng.getrandbits(64)
        for _ in range(members):
            value = centre
            for _ in range(rng.randrange(6)):
                value ^= 1 << rng.randrange(64)
            out.add(value)
    return sorted(out)


def test_fingerprint_of_a_text(monkeypatch):
    texts = [None, "", " \n\t", "One", "two Words", "a b c", "a  b\nc d É é", "the cat sat on the mat " * 40]
    assert [fingerprints.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]
    monkeypatch.setattr(fingerprints, "PIECE", 7)
    assert [fingerprints.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("bits", [8, 16, 32])
def test_points_one_bit_apart_share_an_anchor(bits):
    points = np.array([random.Random(i).getrandbits(bits) for i in range(50)], dtype=np.uint64)

    def anchors(values):
        owner, found = fingerprints.near_anchors(values, bits)
        assert (np.bitwise_count(found ^ values[owner]) <= 2).all()
        return [set(found[owner == i].tolist()) for i in range(len(values))]

    here = anchors(points)
    for bit in range(bits):
        there = anchors(points ^ np.uint64(1 << bit))
        assert all(a & b for a, b in zip(here, there))


@pytest.mark.parametrize("most", [9, 10_000])
def test_links_join_all_near_fingerprints(spark, most):
    values = scattered(1, 12, 25)
    df = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "print long")
    links = [(r["src"] % (1 << 64), r["dst"] % (1 << 64)) for r in fingerprints.fingerprint_links(df, most).collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    label = {v: v for v in values}
    for _ in values:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert label == plain_groups({v: v for v in values})


def test_groups_of_documents(spark):
    story = " ".join(f"word{i}" for i in range(400))
    rows = [(1, None, 0), (2, "", 1), (3, story, 2), (4, story + " end", 3), (4, story + " end", 3), (5, "other words here", 4), (None, story, 5), (6, "x " * 300_000, 6)]
    df = spark.createDataFrame(rows, "doc_id long, text string, print int")
    got = fingerprints.fingerprint_groups(df).collect()
    prints = {i: plain_fingerprint(text) for i, text, _ in rows if i is not None}
    assert sorted((r["doc_id"], r["component_id"]) for r in got if r["doc_id"]) == sorted((i, plain_groups(prints)[i]) for i, _, _ in rows if i)
    assert {r["component_id"] for r in got if r["doc_id"] is None} == {None} and len(got) == len(rows)
    assert fingerprints.fingerprint_groups(df.limit(0)).count() == 0


def test_groups_of_a_whole_table(spark, odd):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{odd}/documents.parquet").collect() if r["doc_id"] is not None}
    prints = {i: plain_fingerprint(text) for i, text in docs.items()}
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in fingerprints.document_fingerprints(spark, odd).collect()}
    groups = plain_groups(prints)
    assert {i: v for i, v in got.items() if i is not None} == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}
