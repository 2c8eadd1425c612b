"""The manifest against a plain computation of the same tree."""

from hashlib import sha256
from zlib import crc32

import pytest

from sitescore.llm import manifest

DOCS = "doc_id long, text string, lang string, source string, n_chars int, node string, tree int"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree, and for each leaf what stands left and right of its path."""
    paths = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, leaves in enumerate(below):
            sibling = nodes[i ^ 1] if i ^ 1 < len(nodes) else ""
            for at in leaves:
                paths[at].append((sibling, "") if i % 2 else ("", sibling))
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        below = [sum(below[i : i + 2], []) for i in range(0, len(below), 2)]
    return nodes[0], paths


def plain_manifest(rows):
    """Rows of (doc_id, leaf, subroot, root, siblings)."""
    trees = {}
    for doc_id, text, lang, source, n_chars, *_ in rows:
        trees.setdefault(lang, []).append((-1 if doc_id is None else doc_id, leaf(doc_id, source, lang, n_chars, text)))
    names = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    done = {lang: plain_tree([h for _, h in sorted(trees[lang])]) for lang in names}
    root, above = plain_tree([done[lang][0] for lang in names])
    out = []
    for lang, upper in zip(names, above):
        for (doc_id, h), path in zip(sorted(trees[lang]), done[lang][1]):
            out.append((None if doc_id == -1 else doc_id, h, done[lang][0], root, path + upper))
    return out


def found(df):
    return sorted(((r["doc_id"], r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["siblings"]]) for r in df.collect()), key=repr)


@pytest.mark.parametrize("levels", [2, 10])
def test_equals_a_plain_tree(spark, levels, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS_PER_BLOCK", levels)
    rows = [(i * 7 % 101, f"text {i} é", ["en", "fr", None, "", "de"][i % 5 if i % 3 else 0], "s", i, "x", 1) for i in range(37)]
    rows += [(200, None, "zz", None, None, None, None), (201, "", "en", "", 0, "", 0), (201, "", "en", "", 0, "", 0), (None, "long " * 50_000, "en", "s", 5, "", 0)]
    got = manifest.merkle_manifest(spark.createDataFrame(rows, DOCS).repartition(5))
    assert found(got) == sorted(plain_manifest(rows), key=repr)


def test_small_tables(spark):
    assert manifest.merkle_manifest(spark.createDataFrame([], DOCS)).count() == 0
    row = (1, "a", None, "s", 1, None, None)
    only = manifest.merkle_manifest(spark.createDataFrame([row], DOCS)).first()
    assert only["leaf"] == only["subroot"] == only["root"] == leaf(1, "s", None, 1, "a") and only["siblings"] == []


def test_changed_documents_are_exposed(spark, odd):
    rows = manifest.document_manifest(spark, odd).collect()
    docs = {r["doc_id"]: r for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    assert len(rows) == spark.read.parquet(f"{odd}/documents.parquet").count()
    for r in rows:
        changed = r["doc_id"] is not None and crc32(str(r["doc_id"]).encode()) % 7 == 0 and docs[r["doc_id"]]["n_chars"] is not None
        assert r["verified"] == (not changed)
