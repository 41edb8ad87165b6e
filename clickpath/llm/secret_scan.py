"""Find credentials in every version of every text, scanning each content once.

A ledger keeps what was scanned: ``findings`` holds one row per content hash
and rule version, ``versions`` one row per path and content.  A new batch of
versions is hashed, only unseen pairs of content and rule version are scanned,
and the findings are joined back to all paths that hold the content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.plans.storage import is_written, write_table

SPANS = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count when ``group`` has ``shortest`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1
    any_case: bool = False


BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=12,
        any_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", shortest=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
RULES = (*BASE_RULES, Rule("key_block", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"))
RULE_VERSION = 1


def find_secrets(text: str | None, rules: tuple[Rule, ...] = RULES) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all matches, by start and then in the order of the rules."""
    found = []
    for order, rule in enumerate(rules):
        flags = re.ASCII | (re.IGNORECASE if rule.any_case else 0)
        for m in re.compile(rule.pattern, flags).finditer(text or ""):
            if m.end(rule.group) - m.start(rule.group) >= rule.shortest:
                found.append((m.start(), order, rule.kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def scan_new_versions(
    texts: DataFrame,
    run_dir: str,
    ledger: DataFrame | None = None,
    rules: tuple[Rule, ...] = RULES,
    rule_version: int = RULE_VERSION,
) -> tuple[DataFrame, DataFrame]:
    """Scan the contents of ``texts`` that ``ledger`` does not know.

    ``texts`` has ``path`` (any type) and ``text``, with one row for each version of
    a path; a null text counts as empty.  ``ledger`` has ``content, rule_version, spans`` from earlier runs.

    Returns ``(findings, versions)``: the ledger's rows to add, and ``path,
    content`` for all of ``texts``.  Both are stored below ``run_dir``.
    """
    text = F.coalesce("text", F.lit(""))
    content = F.unhex(F.sha2(text, 256)).alias("content")
    versions = write_table(texts.select("path", content), f"{run_dir}/versions")
    unseen = texts.select(content, text.alias("text"))
    if ledger is not None:
        unseen = unseen.join(
            ledger.where(F.col("rule_version") == rule_version), "content", "left_anti"
        )

    def scan(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            spans = [
                [{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t, rules)]
                for t in part["text"]
            ]
            yield pd.DataFrame({"content": part["content"], "spans": spans})

    findings = (
        unseen.dropDuplicates(["content"])
        .mapInPandas(scan, f"content binary, spans {SPANS}")
        .select("content", F.lit(rule_version).alias("rule_version"), "spans")
    )
    return write_table(findings, f"{run_dir}/findings"), versions


def scan_with_ledger(texts: DataFrame, run_dir: str, ledger_dir: str) -> tuple[DataFrame, DataFrame]:
    """Scan ``texts`` and keep what was found in ``ledger_dir``, for the runs to come.

    Returns the whole ledger for the current rules, and ``path, content`` for all of
    ``texts``.  Runs that overlap may both add a content; it counts once.
    """
    spark, path = texts.sparkSession, f"{ledger_dir}/findings"
    ledger = spark.read.parquet(path) if is_written(spark, path) else None
    new, versions = scan_new_versions(texts, run_dir, ledger)
    new.write.mode("append").parquet(path)
    known = spark.read.parquet(path).where(F.col("rule_version") == RULE_VERSION)
    return known.dropDuplicates(["content"]), versions


def secrets_by_path(findings: DataFrame, versions: DataFrame) -> DataFrame:
    """``path, spans`` for every path of ``versions``, from the findings of its content."""
    return versions.join(findings, "content").select("path", "spans")
