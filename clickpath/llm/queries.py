"""The operators applied to a folder of tables, one function per result.

Each function takes the session and the folder that holds ``documents.parquet``,
``labels.parquet`` and ``embeddings.parquet``, and reads whole tables.
"""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm import language, lexical_search, line_dedup, mixing, nearest, packing, phrase_index
from clickpath.llm import pseudonyms, secret_scan, simhash, token_alignment, toxicity, vector_dedup
from clickpath.llm.folds import held_out
from clickpath.plans.storage import new_run_dir, write_table

# A secret text.  Runs with the same one give equal values equal pseudonyms.
PSEUDONYM_KEY_CONF = "spark.clickpath.pseudonymKey"
# A shared folder.  Runs with the same one scan only contents that none has scanned yet.
SECRET_LEDGER_CONF = "spark.clickpath.secretLedger"


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_lines_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document has too."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs, new_run_dir(spark, "line_dedup"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = _read(spark, tables_dir, "embeddings")
    asked = vectors.where("vec_id % 20 = 0")
    return nearest.nearest_vectors(vectors, asked, new_run_dir(spark, "nearest"))


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials found in every document, as counts and spans.

    The ledger stays in the folder that the session's settings name, else in one of this run.
    """
    docs = _read(spark, tables_dir, "documents").select(F.col("doc_id").alias("path"), "text")
    run_dir = new_run_dir(spark, "secrets")
    ledger_dir = spark.conf.get(SECRET_LEDGER_CONF, None) or f"{run_dir}/ledger"
    findings, versions = secret_scan.scan_with_ledger(docs, run_dir, ledger_dir)
    found = secret_scan.secrets_by_path(findings, versions)
    base = F.filter("spans", lambda s: s["kind"].isin([r.kind for r in secret_scan.BASE_RULES]))

    def listed(spans: Column | str) -> Column:
        text = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        return F.array_join(F.transform(spans, text), ",")

    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        F.col("path").alias("doc_id"),
        *[count(r.kind).alias(f"n_{r.kind}") for r in secret_scan.BASE_RULES],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def documents_pseudonymized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with personal data replaced by linked pseudonyms.

    Without a key in the session's settings, a run draws one of its own: its
    pseudonyms are linked with each other, but not with those of other runs.
    """
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    secret = spark.conf.get(PSEUDONYM_KEY_CONF, None) or secrets.token_hex()
    return pseudonyms.with_pseudonyms(docs, hashlib.sha256(secret.encode()).digest())


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    docs = _read(spark, tables_dir, "documents")
    groups = simhash.near_duplicate_groups(docs, new_run_dir(spark, "simhash"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every tokenized document lies in the training sequences."""
    pieces = packing.tokenized_pieces(
        _read(spark, tables_dir, "documents"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.packed(digests, new_run_dir(spark, "packing"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, group and kept representative of every embedding."""
    vectors = _read(spark, tables_dir, "embeddings")
    return vector_dedup.near_duplicate_vectors(vectors, new_run_dir(spark, "vector_dedup"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document, and its source's target."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.repetitions(docs, new_run_dir(spark, "mixing"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, _read(spark, tables_dir, "labels"))
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = _read(spark, tables_dir, "documents")
    model = language.fit_language_model(docs)
    found = language.with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    tokenizers = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    docs = _read(spark, tables_dir, "documents")
    found = token_alignment.aligned_documents(docs, tokenizers, new_run_dir(spark, "token_alignment"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")


def best_documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    items = _read(spark, tables_dir, "benchmark")
    docs = _read(spark, tables_dir, "documents")
    return lexical_search.ranked_documents(docs, items, new_run_dir(spark, "lexical_search"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats phrases of benchmark items."""
    run_dir = new_run_dir(spark, "phrase_index")
    index = phrase_index.stored_index(_read(spark, tables_dir, "documents"), f"{run_dir}/index")
    matches = phrase_index.phrase_matches(index, _read(spark, tables_dir, "benchmark"), run_dir)
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return phrase_index.contamination(index, matches).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
