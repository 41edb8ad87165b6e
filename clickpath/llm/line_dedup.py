"""Drop lines that repeat across documents, recognised by log templates.

A fixed-depth tree parses lines the way log parsers do: the first level is the
number of tokens, the next ones are the leading tokens, and below them stand
the templates.  A template generalises variable fields: runs of digits always,
and besides them one third of the tokens after the leading ones.  So two lines
meet in a template when they have equal length and leading tokens and differ
within one third of the rest.  Short lines also meet by chance, so their
templates count only once many documents share them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.llm.columns import unused_name
from clickpath.plans.storage import write_table

LEADING_TOKENS = 3
MIN_TOKENS = 5
MIN_TOKENS_TO_VARY = 12
DOCUMENTS_FOR_SHORT = 20
# Thai, Lao, Burmese, Khmer, Japanese and Chinese have no spaces: a token is up to three characters.
UNSPACED = (
    r"[\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{3007}\x{3040}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]{1,3}"
)


def line_templates(line: Column, leading: int = LEADING_TOKENS) -> Column:
    """The templates that a line belongs to, as an array of ``template, short``.

    ``template`` is a hash; ``short`` marks lines of fewer than ``MIN_TOKENS``
    tokens.  Every line has the template of its own tokens, digits generalised,
    except short ones without a letter: these are the numbers of a table, or
    blank lines and marks that belong to the layout.  Lines of
    ``MIN_TOKENS_TO_VARY`` tokens or more have three further ones, each with one
    third of the tokens after the leading ones left open.
    """

    def of(tokens: Column) -> Column:
        n = F.size(tokens)
        head, rest = F.slice(tokens, 1, leading), n - leading
        a, b = leading + F.floor(rest / 3).cast("int"), leading + F.floor(rest * 2 / 3).cast("int")
        first = F.slice(tokens, leading + 1, F.greatest(a - leading, F.lit(0)))
        second = F.slice(tokens, a + 1, F.greatest(b - a, F.lit(0)))
        third = F.slice(tokens, b + 1, F.greatest(n - b, F.lit(0)))
        template = lambda *parts: F.struct(
            F.xxhash64(n, *parts).alias("template"), (n < MIN_TOKENS).alias("short")
        )
        whole = template(F.lit(0), tokens)
        return F.when(
            (n < MIN_TOKENS) & ~line.rlike(r"\p{L}"), F.array().cast("array<struct<template:bigint,short:boolean>>")
        ).when(n < MIN_TOKENS_TO_VARY, F.array(whole)).otherwise(
            F.array(
                whole,
                template(F.lit(1), head, second, third),
                template(F.lit(2), head, first, third),
                template(F.lit(3), head, first, second),
            )
        )

    masked = F.regexp_replace(F.trim(line), "[0-9]+", "0")
    spaced = F.when(F.octet_length(line) < F.char_length(line) + 2, masked).otherwise(
        F.trim(F.regexp_replace(masked, UNSPACED, " $0 "))
    )
    # The one-element array holds the tokens, so that they are split only once.
    return F.transform(F.array(F.split(spaced, r"\s+")), of)[0]


def repeated_lines(lines: DataFrame, run_dir: str) -> DataFrame:
    """The lines that match a line of another document which stays.

    ``lines`` has ``doc_id, line_no, template, short``, a row per template of a line.
    Of the lines that share a template, those of the first document are its
    keepers.  A line stays if it is a keeper for all its templates, and goes if it
    shares one with a line that stays.  That leaves lines whose keepers went
    themselves; they are gone through again by the same rule, until none is left.
    So whatever goes has a like that stays.

    Templates meet in a minimum that is made before the shuffle.  Returns
    ``doc_id, line_no``.
    """
    recurring = (
        lines.groupBy("template")
        .agg(
            F.min("doc_id").alias("keeper"),
            F.max("doc_id").alias("last"),
            F.bool_or("short").alias("short"),
            F.countDistinct(F.when(F.col("short"), F.col("doc_id"))).alias("documents"),
        )
        .where((F.col("keeper") < F.col("last")) & (~F.col("short") | (F.col("documents") >= DOCUMENTS_FOR_SHORT)))
        .select("template", "keeper")
    )
    recurring = write_table(recurring, f"{run_dir}/recurring")
    rest, gone, step = lines.select("doc_id", "line_no", "template"), [], 0
    while True:
        step += 1
        found = write_table(
            rest.join(recurring.hint("merge"), "template")
            .groupBy("doc_id", "line_no")
            .agg(
                F.min(F.col("keeper") == F.col("doc_id")).alias("stays"),
                F.collect_list("template").alias("templates"),
            ),
            f"{run_dir}/lines-{step}",
        )
        # Stored, so that joins read plain tables, whose hot templates Spark can split.
        staying = write_table(
            found.where("stays").select(F.explode("templates").alias("template")).distinct()
            .withColumn("kept", F.lit(True)),
            f"{run_dir}/staying-{step}",
        )
        judged = write_table(
            found.where("NOT stays")
            .select("doc_id", "line_no", F.explode("templates").alias("template"))
            .join(staying.hint("merge"), "template", "left")
            .groupBy("doc_id", "line_no")
            .agg(F.max("kept").alias("goes"), F.collect_list("template").alias("templates")),
            f"{run_dir}/judged-{step}",
        )
        gone.append(judged.where("goes").select("doc_id", "line_no"))
        rest = judged.where("goes IS NULL").select("doc_id", "line_no", F.explode("templates").alias("template"))
        if not rest.limit(1).count():
            return reduce(DataFrame.unionAll, gone)
        recurring = write_table(
            rest.groupBy("template").agg(F.min("doc_id").alias("keeper")), f"{run_dir}/recurring-{step}"
        )


def without_repeated_lines(docs: DataFrame, run_dir: str) -> DataFrame:
    """``docs`` without the lines that another document has too, by a shared template.

    Adds ``lines_dropped`` and replaces ``text``; every document and every
    other column stays.  A line goes only if a line that stays matches it, mostly
    one of an earlier document; repeats inside one document stay.  Lines of fewer
    than ``MIN_TOKENS`` tokens recur by chance; they are dropped only if
    ``DOCUMENTS_FOR_SHORT`` documents have them.  A null text stays null with no
    line dropped; a document may end up with an empty text.  Rows that share a
    ``doc_id`` are one document, from which the same lines go.

    Only hashes are grouped and joined.  The tables joined grow with the corpus, so
    none of them is broadcast at any size.
    """
    lines = write_table(
        docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .select("doc_id", "line_no", F.inline(line_templates(F.col("line")))),
        f"{run_dir}/lines",
    )
    columns = [c for c in docs.columns if c != "lines_dropped"]
    numbers = unused_name(columns, "numbers")
    dropped = write_table(
        repeated_lines(lines, run_dir).groupBy("doc_id").agg(F.collect_set("line_no").alias(numbers)),
        f"{run_dir}/dropped",
    )

    def kept(texts: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(texts) - 1), F.col(numbers))
        return F.array_join(F.transform(left, lambda n: texts[n]), "\n")

    text = F.when(F.col(numbers).isNull(), F.col("text")).otherwise(
        F.transform(F.array(F.split("text", "\n")), kept)[0]
    )
    return docs.select(*columns).join(dropped.hint("merge"), "doc_id", "left").select(
        *[text.alias(c) if c == "text" else c for c in columns],
        F.coalesce(F.size(numbers), F.lit(0)).alias("lines_dropped"),
    )
