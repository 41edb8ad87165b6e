"""Searches for test items, against scanning every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickpath.llm import lexical_search, phrase_index, terms


def made_up_texts(rng, n, longest=60):
    vocabulary = ["alpha", "Beta", "g4mma", "délta", "epsilon", "zeta", "eta", "ça", "1984", "iota"]
    joints = [" ", " ", " ", "\n", ", ", "-", "  "]
    text = lambda: "".join(w for _ in range(rng.randint(1, longest)) for w in (rng.choice(vocabulary), rng.choice(joints)))
    return [text() for _ in range(n)]


@pytest.fixture
def items(spark):
    return lambda rows: spark.createDataFrame(rows, "item_id long, text string")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_ranking_equals_scoring_one_by_one(documents, items, run_dir, monkeypatch):
    monkeypatch.setattr(lexical_search, "DOCUMENTS_PER_TILE", 16)
    monkeypatch.setattr(lexical_search, "TERMS_PER_TILE", 4)
    monkeypatch.setattr(lexical_search, "MOST_WEIGHT", 700)
    rng = random.Random(2)
    texts = made_up_texts(rng, 150) + [None, "", "-", "alpha " * 3000] + ["zeta eta"] * 40
    asked = [(i, t) for i, t in enumerate(made_up_texts(rng, 12, 20))] + [(90, None), (91, ""), (92, "nowhere")]
    asked.append((93, "eta " * 30))

    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t))
    counts = [Counter(split(t)) for t in texts]
    sizes = [sum(c.values()) for c in counts]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(w for c in counts for w in c)
    expected = []
    for item_id, text in asked:
        scores = []
        for doc, (c, size) in enumerate(zip(counts, sizes), 1):
            m = 75 + 25 * size * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m))
                for w in split(text)
            )
            scores.append((-score, doc))
        best = [(s, d) for s, d in sorted(scores) if s < 0][:20]
        expected += [(item_id, rank, d, -s) for rank, (s, d) in enumerate(best, 1)]

    docs = documents(texts).withColumnRenamed("source", "rank").repartition(3)
    asked += asked[:2]
    found = lexical_search.ranked_documents(docs, items(asked), run_dir).collect()
    assert sorted(map(tuple, found)) == expected


def test_items_are_taken_in_blocks(documents, items, run_dir, monkeypatch):
    rows = [(i, f"alpha beta {i}") for i in range(7)]
    assert [len(b) for b in terms.blocks(items(rows), most_items=3)] == [3, 3, 1]
    assert [len(b) for b in terms.blocks(items(rows), most_characters=25)] == [2, 2, 2, 1]
    assert list(terms.blocks(items([]))) == [[]]


@pytest.mark.parametrize("empty", ["docs", "items"])
def test_nothing_to_search(documents, items, run_dir, empty):
    docs = documents(["alpha"]).where(f"{empty == 'items'}")
    asked = items([(1, "alpha")]).where(f"{empty == 'docs'}")
    assert lexical_search.ranked_documents(docs, asked, f"{run_dir}/ranked").count() == 0
    index = phrase_index.build_index(docs)
    assert phrase_index.phrase_matches(index, asked, f"{run_dir}/phrases").count() == 0


def occurrences(texts, asked, width=10):
    """Words, words hit and items found per document, by comparing every window everywhere."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    out = []
    for text in texts:
        own, hit, found = split(text), set(), set()
        for item_id, asked_text in asked:
            words = split(asked_text)
            for at in range(max(1, len(words) - width + 1) if words else 0):
                window = words[at : at + width]
                for start in range(len(own) - len(window) + 1):
                    if own[start : start + len(window)] == window:
                        hit.update(range(start, start + len(window)))
                        found.add(item_id)
        out.append((len(own), len(hit), sorted(found)))
    return out


def test_phrases_equal_comparing_every_window(documents, items, run_dir, monkeypatch):
    monkeypatch.setattr(phrase_index, "CHARACTERS_PER_SEGMENT", 3_000)
    monkeypatch.setattr(phrase_index, "CANDIDATES_AT_ONCE", 50)
    rng = random.Random(3)
    asked = [(i, t) for i, t in enumerate(made_up_texts(rng, 12, 30))]
    asked += [(50, "alpha"), (51, None), (52, "12 !"), (53, "eta eta eta"), (50, "iota zeta")]
    texts = made_up_texts(rng, 120) + [None, "", "7", "eta " * 500]
    # Passages of items inside other text, and cut in two at the end of a document.
    for _, passage in asked[:12]:
        filler = made_up_texts(rng, 2)
        texts += [f"{filler[0]} {passage} {filler[1]}", passage[: len(passage) // 2], passage[len(passage) // 2 :]]
    docs = documents(texts).withColumnRenamed("lang", "items").repartition(3)
    index = phrase_index.build_index(docs)
    matches = phrase_index.phrase_matches(index, items(asked), run_dir)
    found = phrase_index.contamination(index, matches).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, sorted(r["items"])) for r in found] == occurrences(texts, asked)


def test_near_matches(documents, items, run_dir):
    passage = "one two three four five six seven eight nine ten"
    texts = [
        f"so {passage} it is",
        passage.replace("four five", "five four"),
        passage.replace("six", "six and"),
        passage.replace("six", "6"),
        "one two three four five",
        "six seven eight nine ten",
    ]
    index = phrase_index.build_index(documents(texts).coalesce(1))
    matches = phrase_index.phrase_matches(index, items([(7, passage)]), run_dir)
    found = phrase_index.contamination(index, matches).orderBy("doc_id").collect()
    assert [r["items"] for r in found] == [[7], [], [], [], [], []]
    assert [r["near_items"] for r in found] == [[], [7], [7], [], [], []]


def test_stored_index_has_few_segments_in_a_file(spark, documents, items, run_dir, monkeypatch):
    monkeypatch.setattr(phrase_index, "CHARACTERS_PER_SEGMENT", 100)
    passage = "one two three four five six seven eight nine ten"
    docs = documents([f"{n} {passage} " + "x " * 30 for n in range(30)]).coalesce(1)
    index = phrase_index.stored_index(docs, f"{run_dir}/index")
    in_files = index.groupBy(F.input_file_name()).count().collect()
    assert sum(n for _, n in in_files) == 30
    assert max(n for _, n in in_files) <= phrase_index.SEGMENTS_PER_FILE
    matches = phrase_index.phrase_matches(index, items([(7, passage)]), run_dir)
    assert matches.where("exact").count() == 30
