"""The parts that work on single texts, against brute force and exact round trips."""

import itertools
import os
import random
import struct

import numpy as np
import pytest
from tokenizers import Tokenizer

from sitescore.llm.decontamination import PassageIndex, edit_distance
from sitescore.llm.language import SYMBOLS, CodeLengths
from sitescore.llm.main_text import main_text
from sitescore.llm.nearest_vectors import hilbert_keys
from sitescore.llm.near_duplicates import find_links
from sitescore.llm.packing import TokenIds, packing_runs
from sitescore.llm.shingles import EMPTY_SLOT, shingle_set, super_minhash
from sitescore.llm.sharding import balanced, rebalanced
from sitescore.llm.token_counts import TokenCounts

ODD_TEXTS = [
    "", " ", "a", "a  b", "Tab\tand\nline\r\nends  \n\n here ", "it's we'll x'd", "déjà vu, ñandú… 中文 字", "a\x1cb .\x1c. \x1f",
    "end <|endoftext|> of", "1234 5,6 !!?  ?", " non breaking 　 wide", "trailing   ", "   leading", "🙂🙂 🙂",
]


def test_word_by_word_ids_equal_whole_text_ids():
    folder = os.environ["TOKENIZER_DIR"]
    tokens, whole = TokenIds(folder), Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    random.seed(1)
    made = ["".join(random.choices("ab .,'s\n\t1é \x1c", k=40)) for _ in range(300)]
    for text in ODD_TEXTS + made:
        ids = whole.encode(text, add_special_tokens=False).ids
        assert tokens.encode(text) == struct.pack(f"<{len(ids)}I", *ids), repr(text)


def test_packing_fills_sequences_without_overlap():
    random.seed(2)
    counts = {n: random.randint(1, 9) for n in random.sample(range(1, 61), 40)}
    placed, numbers = {}, {n: set() for n in counts}
    for n, first, last, k, sequence, offset in packing_runs(counts, 100):
        for nth in range(first, last + 1):
            start = offset + (nth - first) % k * n
            placed.setdefault(sequence + (nth - first) // k, []).append((start, start + n))
            numbers[n].add(nth)
    assert all(numbers[n] == set(range(c)) for n, c in counts.items())
    for spans in placed.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= 100 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    assert len(placed) <= -(-sum(n * c for n, c in counts.items()) // 100) + 2


def test_shingle_sets():
    assert len(shingle_set(None)) == len(shingle_set(" \n")) == 0
    assert len(shingle_set("one two")) == 1 and len(shingle_set("a b c d e f")) == 2
    assert shingle_set("A b C d e").tolist() == shingle_set("a B\tc  d\ne").tolist()
    assert shingle_set("a b").tolist() != shingle_set("b a").tolist()
    assert len(shingle_set("a b c d e " * 50)) == 5


def test_super_minhash_estimates_similarity():
    random.seed(3)
    errors = []
    for common in (10, 100, 300):
        words = [str(random.random()) for _ in range(900)]
        sets = [np.unique(np.array([hash(w) & (2**63 - 1) for w in part], dtype=np.uint64)) for part in (words[: 300 + common], words[300:600])]
        a, b = super_minhash(sets, 200)
        assert EMPTY_SLOT not in a
        true = len(np.intersect1d(*sets)) / len(np.union1d(*sets))
        errors.append(abs((a == b).mean() - true))
    assert max(errors) < 0.12
    assert (super_minhash([np.array([7], dtype=np.uint64)], 200) != EMPTY_SLOT).all()


def test_links_join_what_brute_force_joins():
    random.seed(4)
    base = [random.sample(range(60), 30) for _ in range(4)]
    sets = [np.unique(np.array(random.choice(base)[: random.randint(24, 30)] + random.sample(range(100, 200), 3), dtype=np.uint64)) for _ in range(50)]
    group = {i: i for i in range(50)}

    def find(i):
        return i if group[i] == i else find(group[i])

    for a, b in itertools.combinations(range(50), 2):
        common = len(np.intersect1d(sets[a], sets[b]))
        if 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
            group[max(find(a), find(b))] = min(find(a), find(b))
    expected = {(find(i), i) for i in range(50) if find(i) != i}
    assert set(find_links(np.arange(50), sets)) == expected


def test_edit_distance_equals_plain_dynamic_programming():
    random.seed(5)
    for _ in range(200):
        passage, region = (bytes(random.choices(b"abc", k=random.randint(1, n))) for n in (9, 25))
        row = [0] * (len(region) + 1)
        for i, byte in enumerate(passage, 1):
            new = [i]
            for j, other in enumerate(region, 1):
                new.append(min(row[j - 1] + (byte != other), row[j] + 1, new[-1] + 1))
            row = new
        found = edit_distance(passage, region, 100)
        assert found[0] == min(row)


def test_passages_are_found_with_edits_and_not_by_chance():
    random.seed(6)
    words = ["".join(random.choices("etaoinshr", k=random.randint(2, 8))) for _ in range(400)]
    passage = " ".join(words[:40])
    index = PassageIndex([(7, passage), (8, "short"), (9, " ".join(words[100:130]))])
    filler = " ".join(words[200:400])
    edited = passage[:50] + "XY" + passage[53:120] + passage[122:]
    texts = [filler, f"é {filler} {passage.upper()}\n{filler}", f"{filler} {edited} end", passage[: len(passage) // 2], ""]
    found = {(number, item): (start, end, edits) for number, item, start, end, edits in index.find(texts)}
    assert set(found) == {(1, 7), (2, 7)}
    start, end, edits = found[1, 7]
    assert texts[1][start:end] == passage.upper() and edits == 0
    assert 0 < found[2, 7][2] <= 5


def test_repetitive_and_short_passages():
    index = PassageIndex([(1, "-" * 500), (2, "=-" * 150), (3, "yes"), (4, "été")])
    texts = ["-" * 20_000, "ab " + "-" * 300 + "x" + "-" * 210, "=-" * 160, "Oh yes! yesterday, YES été étés"]
    found = [(number, item, edits) for number, item, _, _, edits in index.find(texts)]
    assert found.count((0, 1, 0)) >= 30 and (1, 1, 1) in found and (2, 2, 0) in found
    assert sorted((item, start, end) for number, item, start, end, _ in index.find(texts) if number == 3) == [(3, 3, 6), (3, 19, 22), (4, 23, 26)]


def test_code_lengths_are_probabilities():
    made = np.random.default_rng(1)
    trees = [(codes, made.integers(1, 9, len(codes))) for codes in (np.unique(made.integers(0, SYMBOLS**4, 500)) for _ in range(2))]
    contexts = np.concatenate([trees[0][0] >> 8, trees[1][0] >> 8, made.integers(0, SYMBOLS**3, 500)])
    bits = CodeLengths(trees)((contexts[:, None] * SYMBOLS + np.arange(SYMBOLS)).ravel().astype(np.uint32)).reshape(-1, SYMBOLS, 2)
    assert np.isfinite(bits).all()
    # without exclusion of what a longer context has, a context's shares add up to less than one
    assert (np.exp2(-bits.astype(float)).sum(axis=1) <= 1 + 1e-4).all()


def test_token_counts_equal_best_of_all_segmentations():
    vocabulary = {"▁": -3.0, "▁a": -2.0, "a": -2.5, "b": -2.6, "ab": -3.1, "ba": -4.0, "▁ab": -3.0, "bab": -5.0, "aba": -5.2}
    words = ["".join(w) for n in range(1, 7) for w in itertools.product("ab", repeat=n)]
    counts = TokenCounts(vocabulary)
    counts.add(words)

    def best(text):
        if not text:
            return 0.0, 0
        options = [(vocabulary[text[:n]], best(text[n:])) for n in range(1, len(text) + 1) if text[:n] in vocabulary]
        return max((round(value + rest[0], 9), rest[1] - 1) for value, rest in options)

    assert all(counts[w] == -best("▁" + w)[1] for w in words)
    counts.add(["é"])
    assert counts["é"] == 3  # word start and two bytes


def test_hilbert_neighbours_are_one_step_apart():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    path = cells[np.argsort(keys)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_main_text_of_a_page():
    # the page is made up for this test
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a>Home</a></nav>
    <div class="cookie notice">We use cookies on this site and ask for consent to it.</div>
    <article><h1>A &amp; B</h1><p>First   paragraph of the
    story with <b>bold</b> text.<p>Short.<script>if (a < b) "</p>"</script><p>Third paragraph, long enough to be read.</article>
    <div id="comments"><p>A reader's long comment about the story, which is not part of it.</p></div><footer>&copy; X</footer>"""
    assert main_text(page) == "A & B\nFirst paragraph of the story with bold text.\nShort.\nThird paragraph, long enough to be read."
    assert main_text(None) == main_text("") == main_text("<nav>menu</nav>") == ""
    assert main_text("plain words") == "plain words"


def test_main_text_keeps_all_parts_of_an_article():
    # the pages are made up for this test
    long = "<p>" + "A long paragraph of the story, with many words and no tags in it. " * 12 + "</p>"
    cells = "".join(f"<tr><td>k{i}</td><td>v{i}</td></tr>" for i in range(12))
    for around in ("article", "main", "div"):
        text = main_text(f"<body><{around}>{long * 3}<table>{cells}</table><section><h2>Note</h2></section>{long * 3}</{around}></body>")
        assert all(f"k{i}\nv{i}" in text for i in range(12)) and "Note" in text
    side = '<div class="sidebar"><p>Other stories of the week</p></div><div id="comments"><article class="comment">Nice story!</article></div>'
    for name in ("content-sidebar-wrap", "container no-sidebar"):
        for tag in ("article", "main", "div"):
            text = main_text(f'<body><div class="{name}"><{tag}>{long}</{tag}>{side if tag != "div" else ""}</div></body>')
            assert text.startswith("A long") and "Other" not in text and "Nice" not in text


def test_main_text_of_pages_with_loose_markup():
    # the pages are made up for this test
    story = "<p>" + "A long paragraph of the story, with many words and no tags in it. " * 5 + "</p>"
    want = main_text(f"<body>{story * 2}</body>")
    assert want.count("\n") == 1
    menu = "<a href=1>Home</a><a href=2>News</a>"
    assert main_text(f"<html><head><title>T</title><meta charset=utf-8><body>{story * 2}") == want
    assert main_text(f"<head><title>T</title>{story * 2}") == want
    assert main_text(f'<body><form action="/"><input name=state>{story * 2}</form></body>') == want
    assert main_text(f"<body><form><label>Your name and the mail address</label><input></form>{story * 2}</body>") == want
    for side in ("nav", "aside"):
        for inner in ("<div>", "<table><tr><td>", "<section><div>"):
            assert main_text(f"<body><{side}>{inner}{menu}</{side}><div>{story * 2}</div></body>") == want
    header = "<header><h1>The <i>headline</i></h1><time>Monday</time><a>Share</a></header>"
    assert main_text(f"<body><header><h1>Site</h1></header><article>{header}{story * 2}</article></body>") == "The headline\n" + want


def test_rebalancing_moves_little():
    random.seed(8)
    sizes = [{"slot": i, "parts": 1, "part": 0, "bytes": random.randint(1, 100)} for i in range(500)]
    first = balanced(sizes, 8)
    assert rebalanced(first, sizes, 8) == sorted(rebalanced(first, sizes, 8), key=lambda r: r["shard"])
    assert {(r["slot"], r["shard"]) for r in rebalanced(first, sizes, 8)} == {(r["slot"], r["shard"]) for r in first}
    grown = rebalanced(first, sizes, 9)
    before = {r["slot"]: r["shard"] for r in first}
    moved = [r for r in grown if r["shard"] != before[r["slot"]]]
    assert {r["version"] for r in grown} == {2} and sum(r["bytes"] for r in moved) < sum(r["bytes"] for r in sizes) * 0.2
    totals = [sum(r["bytes"] for r in grown if r["shard"] == s) for s in range(9)]
    assert max(totals) < 1.05 * min(totals)


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_odd_texts_have_some_result(text):
    assert shingle_set(text) is not None and main_text(text) is not None
    assert list(PassageIndex([]).find([text])) == []
