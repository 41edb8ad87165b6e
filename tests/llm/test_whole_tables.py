"""Every operator and the chain of all stages on tables with odd rows and clashing columns."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from clickpath.llm import language, line_dedup, mixing, packing, pseudonyms

# Names that operators use for columns of their own.
TAKEN = [
    "count", "prediction", "lang_PRED_", "numbers", "dropped", "template", "line", "line_no", "pseudonymized",
    "time", "size", "source_size", "target", "copies", "row", "share", "weight", "mix_source", "place", "stays",
]

ENGLISH = "the weather in the harbour was calm and the boats came home before the night"
GERMAN = "das wetter im hafen war ruhig und die boote kamen vor der nacht nach hause"


@pytest.fixture
def crowded(documents):
    """Documents in two languages with odd texts, and a value under every taken name."""
    rng = random.Random(9)
    rows = []
    for i in range(120):
        words = (ENGLISH if i % 2 else GERMAN).split()
        text = "\n".join(" ".join(rng.choices(words, k=14)) for _ in range(6))
        rows.append((text, "en" if i % 2 else "de", rng.choice(["web", "books", None])))
    rows += [(None, "en", "web"), ("", "de", "web"), ("½ ²", "en", None), rows[0], rows[1], ("wort " * 30_000, "de", "web")]
    docs = documents(rows)
    return docs.select("*", *[F.concat(F.lit(f"{c}-"), "doc_id").alias(c) for c in TAKEN])


def test_columns_of_any_name_come_back_unchanged(crowded, run_dir):
    model = language.fit_language_model(crowded)
    results = [
        language.with_language(crowded, model),
        line_dedup.without_repeated_lines(crowded, f"{run_dir}/lines"),
        pseudonyms.with_pseudonyms(crowded, b"key"),
        mixing.mixed_documents(crowded, f"{run_dir}/mixing"),
    ]
    for result in results:
        rows = result.select("doc_id", *TAKEN).distinct().collect()
        assert len(rows) > 60
        assert all(r[c] == f"{c}-{r.doc_id}" for r in rows for c in TAKEN)


def test_texts_without_letters_have_no_language(documents):
    docs = documents([(ENGLISH, "en", "web"), (GERMAN, "de", "web"), "½ ²", "① 12", None])
    model = language.LanguageModel(["de", "en"])
    found = language.with_language(docs, model).orderBy("doc_id").collect()
    assert [r.lang_pred == language.UNDETERMINED for r in found] == [False, False, True, True, True]


def test_all_stages_in_a_row(spark, crowded, run_dir):
    docs = crowded
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, run_dir)
        docs.write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
        if name != "packing":
            assert docs.columns == before.columns
            assert 0 < docs.count()
    # Sequences are filled without gaps.
    for sequence in docs.groupBy("sequence_id").agg(F.sum("length").alias("used"), F.max(F.col("offset") + F.col("length")).alias("end")).collect():
        assert sequence.used == sequence.end <= packing.CAPACITY


def test_all_stages_without_documents(spark, crowded, run_dir):
    docs = crowded.where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, run_dir)
    assert docs.count() == 0
