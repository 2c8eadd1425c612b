"""The operators as Spark jobs, over small tables that the tests build and the smallest given ones."""

import os
import textwrap

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sitescore.llm import decontamination, language, licences, main_text, near_duplicates, nearest_vectors, packing, sharding, token_counts, toxicity
from sitescore.llm.tables import is_held_out, read_table

TOKENIZERS = os.environ["TOKENIZER_DIR"]
DOCS = "doc_id long, text string, lang string, score double, label string"


@pytest.fixture(scope="module")
def docs(spark):
    story = " ".join(f"word{i}" for i in range(60))
    rows = [
        (1, story), (2, story), (3, story + " end"), (4, story.replace("word30 ", "")), (5, None), (6, ""), (7, " \n "), (8, "one"),
        (9, "one"), (10, "x " * 5000), (11, "Intro line\nReleased under the MIT License.\nmore"), (11, "Intro line\nReleased under the MIT License.\nmore"),
        (12, "12345 !!"),
    ]
    return spark.createDataFrame([(i, text, "en", 0.5, "x") for i, text in rows], DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates(docs, nothing):
    rows = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert [rows[i]["component_id"] for i in range(1, 11)] == [1, 1, 1, 1, 5, 6, 7, 8, 8, 10]
    assert [rows[i]["n_shingles"] for i in (1, 5, 6, 7, 8, 10)] == [56, 0, 0, 0, 1, 1]
    assert not rows[2]["kept"] and rows[5]["kept"]
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0
    assert near_duplicates.drop_near_duplicates(docs).columns == docs.columns


def test_large_buckets_are_searched_in_blocks(spark, docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_BLOCK", 60)
    rows = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert [rows[i] for i in (1, 2, 3, 4)] == [1, 1, 1, 1]


def test_packing(docs, nothing):
    packed = packing.pack_documents(docs, TOKENIZERS, capacity=64, with_ids=True)
    rows = packed.collect()
    assert {r["doc_id"] for r in rows} == set(range(1, 13)) and all(len(r["ids"]) == 4 * r["length"] for r in rows)
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for spans in by_sequence.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 64
    assert len(by_sequence) <= -(-sum(r["length"] for r in rows) // 64) + 1
    assert packing.pack_documents(nothing, TOKENIZERS).count() == 0


def test_licences(docs, nothing):
    rows = licences.find_licences(docs).collect()
    assert sorted((r["doc_id"], r["line"], r["licence"]) for r in rows) == [(11, 2, "MIT"), (11, 2, "MIT")]
    assert licences.find_licences(nothing).count() == 0


def test_licences_inside_longer_texts(spark):
    mit = next(text for name, text in licences.TEMPLATES if name == "MIT" and len(text) > 200)
    filler = "def main(argument): return the value of it\n" * 200
    wrapped = "\n".join("# " + line for line in textwrap.wrap(mit, 78))
    texts = {
        1: "Copyright 2020 Foo. Released under the MIT License.",
        2: f"{filler}{wrapped}\n{filler}",
        3: f"{filler}Some words. Licensed under the BSD 3-Clause License. Licensed under CC BY 4.0. More words\n" + "x " * 50_000,
        4: "The permission of the license was granted to no person.",
        5: "Released under the MIT License.",
        6: mit.replace("substantial", "").replace(". ", ".\n"),
    }
    rows = licences.find_licences(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["line"], r["licence"]) for r in rows) == [
        (1, 1, "MIT"), (2, 201, "MIT"), (3, 201, "BSD-3-Clause"), (3, 201, "CC-BY-4.0"), (5, 1, "MIT"), (6, 1, "MIT"),
    ]
    assert next(r["matched_text"] for r in rows if r["doc_id"] == 2) == wrapped


def test_shards(spark, docs, nothing, tmp_path):
    rows, slot_map = sharding.assign_shards(docs, str(tmp_path / "map"), shards=3, slots=16)
    rows = rows.collect()
    assert len(rows) == docs.count() and {r["version"] for r in slot_map.collect()} == {1}
    for shard in {r["shard"] for r in rows}:
        positions = sorted(r["position"] for r in rows if r["shard"] == shard)
        assert positions == list(range(len(positions)))
    assert len({r["shard"] for r in rows if r["doc_id"] in (8, 9)}) == 1
    assert sharding.assign_shards(nothing, str(tmp_path / "none"))[0].count() == 0


def test_only_a_text_over_its_share_is_split_and_the_map_is_edited(spark, tmp_path):
    def texts(more):
        rows = [(i, f"text {i // 2} " * 3) for i in range(2000)] + [(10_000 + i, "the same text " * 3) for i in range(400)]
        return spark.createDataFrame(rows + [(20_000 + i, f"new {i}") for i in range(more)], "doc_id long, text string").repartition(3)

    placed = []
    for more in (0, 300):
        rows, slot_map = sharding.assign_shards(texts(more), str(tmp_path / "map"), shards=4, slots=8)
        rows = {r["doc_id"]: r for r in rows.collect()}
        placed.append({i: r["shard"] for i, r in rows.items()})
        assert all(rows[i]["shard"] == rows[i + 1]["shard"] for i in range(0, 2000, 2))
        assert {r["version"] for r in slot_map.collect()} == {len(placed)}
        sizes = [sum(r["size"] for r in rows.values() if r["shard"] == shard) for shard in range(4)]
        assert max(sizes) < 1.6 * min(sizes)
    assert sum(placed[0][i] != placed[1][i] for i in placed[0]) < 0.5 * len(placed[0])
    assert {r["version"] for r in sharding.latest_map(spark, str(tmp_path / "map"))} == {2}


def test_token_counts(docs, nothing):
    rows = {r["doc_id"]: r for r in token_counts.count_tokens(docs, os.path.join(TOKENIZERS, "piece_bpe_32k.model")).collect()}
    assert rows[5]["n_tokens"] == rows[7]["n_tokens"] == 0 and rows[10]["n_words"] == 5000 and rows[10]["n_tokens"] >= 5000


def test_passages(spark, docs, nothing):
    benchmark = spark.createDataFrame([(1, " ".join(f"word{i}" for i in range(10, 40))), (2, None), (3, "")], "item_id long, text string")
    found = {r["doc_id"]: r["edits"] for r in decontamination.find_passages(docs, benchmark).collect()}
    assert found == {1: 0, 2: 0, 3: 0, 4: 7}
    assert decontamination.drop_contaminated(docs, benchmark).count() == docs.count() - 4
    assert decontamination.find_passages(docs, nothing.select(F.col("doc_id").alias("item_id"), "text")).count() == 0


def test_language_accuracy_on_held_out_documents(spark, sf01, docs, nothing):
    found = language.document_languages(spark, sf01).where("held_out").join(read_table(spark, sf01, "documents"), "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = {r["doc_id"]: r["lang_pred"] for r in language.identify_language(docs, docs).collect()}
    assert odd[5] == odd[6] == odd[12] == "und" and odd[1] == "en"
    assert {r["lang_pred"] for r in language.identify_language(docs, nothing).collect()} == {"und"}


def test_texts_in_no_learned_language_are_dropped(spark, sf01):
    docs = read_table(spark, sf01, "documents")
    odd = ["Это русский текст, который модель никогда не видела.", "1234", None, "Tämä on suomenkielinen teksti jota malli ei ole nähnyt."]
    rows = spark.createDataFrame([(-i, text) for i, text in enumerate(odd)], "doc_id long, text string")
    kept = language.keep_identified(docs.select("doc_id", "text").unionByName(rows), docs)
    assert kept.where("doc_id <= 0").where("doc_id < 0 OR text LIKE 'Это%'").count() == 0
    assert kept.count() == docs.where(F.col("text").rlike(r"\p{L}")).count()


def test_a_language_with_mostly_copies_is_learned(spark):
    # made-up words: the second language uses three of the first one's five letters
    made = "concat_ws(' ', transform(sequence(1, 30), i -> translate(conv(abs(hash(id, i)), 10, 5), '01234', '{}'))) AS text"
    first, second = (spark.range(60).selectExpr("id", made.format(letters), f"'{letters}' AS lang") for letters in ("abcde", "abcab"))
    copies = spark.range(400_000).selectExpr("id", "'abc' AS text", "'abcab' AS lang")
    found = language.identify_language(second.withColumnRenamed("id", "doc_id"), first.union(second).union(copies))
    assert {r["lang_pred"] for r in found.collect()} == {"abcab"}


def test_languages_of_one_script_are_told_apart(spark):
    # made-up words of rare letters; many other letters are more frequent in the training texts
    made = "concat_ws(' ', transform(sequence(1, 9), i -> translate(conv(abs(hash(id, i)), 10, 4), '0123', '{}'))) AS text"
    first, second = (spark.range(40).selectExpr("id AS doc_id", made.format(letters), f"'{letters}' AS lang") for letters in ("խծկհ", "ձղճմ"))
    other = spark.range(40).selectExpr("id", "repeat('déjà größer çà œuvre жизнь', 40 + int(id)) AS text", "'other' AS lang")
    training = first.union(second).union(other)
    found = language.identify_language(first.union(second).selectExpr("doc_id + IF(lang = 'ձղճմ', 100, 0) AS doc_id", "text"), training)
    assert all(r["lang_pred"] == ("ձղճմ" if r["doc_id"] >= 100 else "խծկհ") for r in found.collect())


def test_toxicity_accuracy_on_held_out_documents(spark, sf01, docs, nothing):
    found = toxicity.document_toxicity(spark, sf01).where("held_out").join(read_table(spark, sf01, "labels"), "doc_id")
    assert found.select(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.9
    none = toxicity.score_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert none.count() == docs.count() and none.agg(F.max("score")).first()[0] == 0


def test_main_text(spark):
    pages = spark.createDataFrame([(1, "u", None, 1), (2, None, "<p>Hi &amp; bye</p>", 2)], "page_id long, url string, html string, text int")
    assert [tuple(r) for r in main_text.extract_main_text(pages).orderBy("page_id").collect()] == [(1, "u", "", 0), (2, None, "Hi & bye", 8)]


def test_nearest_vectors_against_brute_force(spark):
    import numpy as np

    random = np.random.default_rng(0)
    vectors = random.normal(size=(300, 8)) + random.integers(0, 4, size=(300, 1)) * 3
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, [1.0, None] * 4), (304, rows[5][1]), (305, [])]
    found = nearest_vectors.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 20 = 0", k=5)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    known = {i: np.array(v) for i, v in rows if i < 300 or i == 304}
    hits = 0
    for q, ids in got.items():
        best = sorted((-float((known[q] * v).sum()), i) for i, v in known.items() if i != q)[:5]
        hits += len(set(ids) & {i for _, i in best})
    assert len(got) == 15 and hits >= 0.9 * 75


def test_each_group_of_a_vector_search_has_few_queries(spark, monkeypatch):
    # a third of the vectors are equal, so windows are wide and bring many queries to each block
    rows = spark.range(3000).selectExpr("id AS vec_id", "array(1D, 2D, IF(id % 3 = 0, 0D, id / 3000D)) AS embedding")
    expected = sorted(map(tuple, nearest_vectors.nearest_vectors(rows, "vec_id % 2 = 0", k=3).collect()))
    search = nearest_vectors._search_block

    def search_few(k):
        search_any = search(k)

        def few(queries, block):
            if len(queries) > 200:
                raise MemoryError(f"{len(queries)} queries in one group")
            return search_any(queries, block)

        return few

    monkeypatch.setattr(nearest_vectors, "_search_block", search_few)
    monkeypatch.setattr(nearest_vectors, "QUERIES_PER_GROUP", 100, raising=False)
    assert sorted(map(tuple, nearest_vectors.nearest_vectors(rows, "vec_id % 2 = 0", k=3).collect())) == expected


def test_pipeline_keeps_clean_documents(spark, sf01):
    docs = read_table(spark, sf01, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf01)
        assert kept.columns == docs.columns and kept.count() > 0.8 * docs.count()
    packed = corpus_pipeline.run(spark, sf01)
    assert packed.join(docs, "doc_id", "left_anti").count() == 0
    assert docs.where(is_held_out(F.col("doc_id"))).count() > 0
