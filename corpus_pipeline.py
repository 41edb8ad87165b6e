"""From raw documents to packed training sequences, in five stages.

Each stage works on all that the one before it kept.  Stages are functions of
``(spark, docs, tables_dir)``; all but the last return the columns of the
documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickpath.llm import language, line_dedup, mixing, packing, simhash
from clickpath.plans.storage import new_run_dir, write_table

LEAST_LANGUAGE_SCORE = 0.5
TEXTS_AT_ONCE = 1_000


def hand_over_few_texts(spark: SparkSession) -> None:
    """Let Python workers take texts in small batches, since each batch is held several times."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose text is clearly in one of the corpus's languages."""
    hand_over_few_texts(spark)
    found = language.with_language(docs, language.fit_language_model(docs))
    clear = (found["lang_pred"] != language.UNDETERMINED) & (found["score"] >= LEAST_LANGUAGE_SCORE)
    return found.where(clear).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that an earlier document has too, and documents of which nothing is left."""
    found = line_dedup.without_repeated_lines(docs, new_run_dir(spark, "line_dedup"))
    return found.where("lines_dropped = 0 OR text RLIKE '[^\\\\s]'").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    hand_over_few_texts(spark)
    groups = simhash.near_duplicate_groups(docs, new_run_dir(spark, "simhash"))
    kept = groups.where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and thin documents until every source has its target weight."""
    return mixing.mixed_documents(docs, new_run_dir(spark, "mixing"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every piece, with its place in the training sequences."""
    hand_over_few_texts(spark)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packed(packing.tokenized_pieces(docs, tokenizer), new_run_dir(spark, "packing"))


STAGES = [
    ("language", identify_language),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``tables_dir``, each stored before the next."""
    out = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, tables_dir), f"{out}/{name}")
    return docs
