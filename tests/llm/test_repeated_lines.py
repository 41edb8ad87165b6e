"""Lines that go always have a like that stays, also in chains of similar lines."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from clickpath.llm import line_dedup


def templates(docs):
    """The templates of every line, by document and line number."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    rows = lines.select("doc_id", "line_no", line_dedup.line_templates(F.col("line")).alias("own")).collect()
    return {(r.doc_id, r.line_no): {t.template for t in r.own} for r in rows}


def test_a_chain_of_similar_lines_keeps_its_unlike_ends(documents, run_dir):
    line = "so it was that one two three four five six seven eight".split()
    chain = [line, [*line[:9], "A", "B", "C"], [*line[:6], "D", "E", "F", "A", "B", "C"]]
    chain.append([*line[:3], "G", "H", "I", "D", "E", "F", "A", "B", "C"])
    docs = documents([" ".join(words) for words in chain])
    found = line_dedup.without_repeated_lines(docs, run_dir).orderBy("doc_id").collect()
    assert [r.lines_dropped for r in found] == [0, 1, 0, 1]


def test_every_dropped_line_has_a_like_that_stays(documents, run_dir):
    rng = random.Random(7)
    lines = [[rng.choice("abc") * 3 for _ in range(12)] for _ in range(4)]
    texts = []
    for _ in range(80):
        own = []
        for _ in range(3):
            words = rng.choice(lines)[:]
            at = rng.choice([3, 6, 9])
            words[at : at + 3] = rng.choices(["x", "y", "z"], k=3)
            lines.append(words)
            own.append(" ".join(words))
        texts.append("\n".join(own))
    docs = documents(texts)
    before = templates(docs)
    gone = {tuple(r) for r in line_dedup.repeated_lines(
        docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).select(
            "doc_id", "line_no", F.inline(line_dedup.line_templates(F.col("line")))), run_dir).collect()}
    stays = set().union(*[own for line, own in before.items() if line not in gone])
    assert len(gone) > 30
    assert all(before[line] & stays for line in gone)
    # What stays is unlike all that stays in other documents.
    kept = [(line, own) for line, own in before.items() if line not in gone]
    assert not any(a & b for (i, a) in kept for (j, b) in kept if i[0] < j[0])
