"""Near-duplicate documents by SimHash fingerprints and a Gray-ordered bit index.

A fingerprint has 64 bits; two documents are linked when their fingerprints
differ in at most ``max_bits`` of them.  The links are found without comparing
all pairs, in an index whose upper nodes are shared masked bit patterns:

* The 64 bits are cut into ``max_bits + 1`` fields.  Fingerprints at most
  ``max_bits`` apart agree on one whole field at least, so they meet in one of the
  groups that share the first bits of a field.  These patterns are the top of the
  index and spread it over the cluster.  They have as many bits as leave some
  thousands of fingerprints in a group; larger groups are split by further bits.
* Below a pattern, fingerprints are sorted by Gray rank, which puts those with
  few differing bits side by side.  Runs of neighbours become nodes that keep
  the bits all their members share; a search adds up the differences against
  those bits and leaves out the whole run once they exceed ``max_bits``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm.components import connected_components
from clickpath.plans.storage import write_table

FAN_OUT = 16
USUAL_IN_GROUP = 2_000
MOST_IN_GROUP = 20_000
SHINGLES_AT_ONCE = 100_000


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
    text shorter than a shingle counts as one shingle.  A bit is set when more
    than half of the shingle hashes (XXH64, seed 42) have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - span + 1].tolist(), ends[span - 1 :].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        hashes = np.array([digest(joined[s:e], 42) for s, e in zip(starts[part], ends[part])], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) per document."""

    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            bits = np.array([simhash(t, shingle_words) for t in part["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": part["doc_id"], "fingerprint": bits.view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(batches, "doc_id long, fingerprint long")


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Position of each 64-bit word in the Gray code sequence."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``i < j`` of all words in ``bits`` that differ in at most ``max_bits`` bits."""
    if len(bits) <= FAN_OUT:
        i, j = np.triu_indices(len(bits), 1)
        near = np.bitwise_count(bits[i] ^ bits[j]) <= max_bits
        return i[near], j[near]
    order = np.argsort(gray_rank(bits), kind="stable")
    levels = [(bits[order], np.full(len(bits), ~np.uint64(0)))]
    while len(levels[-1][0]) > FAN_OUT:
        pattern, mask = levels[-1]
        first = np.arange(0, len(pattern), FAN_OUT)
        ones, some = np.bitwise_and.reduceat(pattern, first), np.bitwise_or.reduceat(pattern, first)
        levels.append((ones, np.bitwise_and.reduceat(mask, first) & ~(ones ^ some)))
    found = []
    for at in range(0, len(bits), 4096):
        asked = np.arange(at, min(at + 4096, len(bits)))
        who = np.repeat(asked, len(levels[-1][0]))
        node = np.tile(np.arange(len(levels[-1][0])), len(asked))
        for depth in range(len(levels) - 1, -1, -1):
            pattern, mask = levels[depth]
            keep = np.bitwise_count((levels[0][0][who] ^ pattern[node]) & mask[node]) <= max_bits
            who, node = who[keep], node[keep]
            if depth:
                node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                who = np.repeat(who, FAN_OUT)
                there = node < len(levels[depth - 1][0])
                who, node = who[there], node[there]
        found.append((who[who < node], node[who < node]))
    i, j = (order[np.concatenate(x)] for x in zip(*found))
    return np.minimum(i, j), np.maximum(i, j)


def group_masks(max_bits: int, bits: int) -> list[list[int]]:
    """The bits that a group shares, on three levels, as signed longs.

    First the leading ``bits`` bits of each of ``max_bits + 1`` fields, then the whole
    fields, then each of these with one part of the bits outside it.  Near
    fingerprints share a mask on every level.
    """

    def parts(free: list[int]) -> list[list[int]]:
        return [part.tolist() for part in np.array_split(np.array(free, int), max_bits + 1)]

    fields = parts(list(range(63, -1, -1)))
    further = [field + part for field in fields for part in parts([b for b in range(64) if b not in field])]
    signed = lambda own: (m := sum(1 << b for b in own)) - (m >> 63 << 64)
    return [[signed(own) for own in level] for level in ([f[:bits] for f in fields], fields, further)]


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``a, b`` between the ``node`` values of near fingerprints.

    ``distinct`` has one row per fingerprint (``node, fingerprint``), best as a stored
    table.  Fingerprints are grouped by the masks of the first level; groups with
    more than ``MOST_IN_GROUP`` go on to the next.
    """
    bits = (distinct.count() // USUAL_IN_GROUP).bit_length()
    levels = group_masks(max_bits, bits)
    rows = distinct.select("node", "fingerprint", F.lit(0).alias("field"))
    found, before, keys = [], 1, ["field", "pattern"]
    for masks in levels:
        each = len(masks) // before
        own = F.sequence(F.col("field") * each, F.col("field") * each + (each - 1))
        mask = F.get(F.array(*[F.lit(m).cast("long") for m in masks]), F.col("field"))
        rows = rows.withColumn("field", F.explode(own)).withColumn("pattern", F.col("fingerprint").bitwiseAND(mask))
        large = rows.groupBy(*keys).count().where(F.col("count") > MOST_IN_GROUP).select(*keys)
        last = masks is levels[-1] or not large.limit(1).count()
        small = rows if last else rows.join(large, keys, "left_anti")
        found.append(_links_in_groups(small.groupBy(*keys), max_bits))
        if last:
            break
        rows, before = rows.join(large, keys, "left_semi").drop("pattern"), len(masks)
    return reduce(DataFrame.unionAll, found)


def _links_in_groups(groups, max_bits: int) -> DataFrame:
    """The near fingerprints of every group, found in its Gray-ordered tree."""

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for bits, nodes in zip(part["bits"], part["nodes"]):
                i, j = close_pairs(np.asarray(bits, np.int64).view(np.uint64), max_bits)
                if len(i):
                    nodes = np.asarray(nodes, np.int64)
                    yield pd.DataFrame({"a": nodes[i], "b": nodes[j]})

    lists = groups.agg(F.collect_list("fingerprint").alias("bits"), F.collect_list("node").alias("nodes"))
    return lists.where(F.size("nodes") > 1).select("bits", "nodes").mapInPandas(search, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, run_dir: str, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per document: ``doc_id, fingerprint`` (signed long) and
    ``component_id``, the smallest ``doc_id`` of its group.  Equal fingerprints
    are merged before the search, so a text with very many copies counts once.
    A null or blank text has fingerprint 0 and is linked like any other.
    Further columns of ``docs`` are ignored; tables go below ``run_dir``.
    """
    marked = write_table(fingerprints(docs, shingle_words), f"{run_dir}/fingerprints")
    distinct = write_table(
        marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), f"{run_dir}/distinct"
    )
    labels = connected_components(fingerprint_links(distinct, max_bits), run_dir)
    groups = write_table(
        distinct.join(labels, "node", "left").select(
            "fingerprint", F.coalesce("component", "node").alias("component_id")
        ),
        f"{run_dir}/groups",
    )
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
