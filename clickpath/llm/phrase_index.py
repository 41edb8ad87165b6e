"""Find the phrases of test items in training documents with a positional inverted index.

The index is kept in segments.  A segment holds some whole documents, laid end to
end, and for each of their words the places where it stands.  So a segment answers
for its documents alone: a search reads every segment where it lies and shuffles
nothing but its matches.

A phrase is found by intersecting lists of places, each moved back by the word's
offset in the phrase.  The search begins with the rarest word, whose list is the
shortest, and goes on with the next rarest.  Lists may also meet within some
places, which finds phrases with words moved, added or left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.llm.terms import blocks, words
from clickpath.plans.storage import write_table

PHRASE_WORDS = 10
# How far a word of a near match may stand from its place in the phrase.
SLACK = 2
# Empty places between documents, so that no match reaches from one into the next.
GAP = 64
CHARACTERS_PER_SEGMENT = 4_000_000
# A reader holds all segments of a file at once.
SEGMENTS_PER_FILE = 4
CANDIDATES_AT_ONCE = 2_000_000

SEGMENT = (
    "doc_ids array<long>, starts array<long>, lengths array<long>, "
    "words array<binary>, ends array<long>, places array<int>"
)
MATCHES = "doc_id long, item_id long, start long, length long, exact boolean"


def segment(doc_ids: list[int], texts: list[list[bytes]]) -> pa.RecordBatch:
    """Index some documents, given as lists of words.

    ``starts`` and ``lengths`` say where each document lies.  The places of the
    n-th word end at ``ends[n]`` in ``places``.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(lengths + GAP) - lengths - GAP
    numbers = {w: n for n, w in enumerate(sorted(set().union(*texts)))}
    ids = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int32, lengths.sum())
    places = np.arange(len(ids)) + np.repeat(GAP * np.arange(len(texts)), lengths)
    columns = {
        "doc_ids": np.array(doc_ids, np.int64),
        "starts": starts,
        "lengths": lengths,
        "words": pa.array(list(numbers), pa.binary()),
        "ends": np.cumsum(np.bincount(ids, minlength=len(numbers))),
        "places": places[np.argsort(ids, kind="stable")].astype(np.int32),
    }
    return pa.RecordBatch.from_pydict(
        {k: pa.ListArray.from_arrays([0, len(v)], v) for k, v in columns.items()}
    )


def build_index(docs: DataFrame) -> DataFrame:
    """Index ``doc_id, text``; one row per segment.  :func:`stored_index` keeps it."""

    def index(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for part in parts:
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"]):
                text = text.as_py()
                ids.append(doc_id)
                texts.append(words(text))
                size += len(text or "")
                if size >= CHARACTERS_PER_SEGMENT:
                    yield segment(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield segment(ids, texts)

    return docs.select("doc_id", "text").mapInArrow(index, SEGMENT)


def stored_index(docs: DataFrame, path: str) -> DataFrame:
    """The index of ``docs``, written at ``path`` in files small enough to be searched in little memory."""
    return write_table(build_index(docs), path, rows_per_file=SEGMENTS_PER_FILE)


class Phrases:
    """The windows of ``width`` consecutive words of some items; a shorter item is one window."""

    def __init__(self, items: list[tuple[int, str]], width: int = PHRASE_WORDS):
        self.words: dict[bytes, int] = {}
        rows, self.items, self.lengths = [], [], []
        for item_id, text in items:
            ids = [self.words.setdefault(w, len(self.words)) for w in words(text)]
            for at in range(max(1, len(ids) - width + 1) if ids else 0):
                own = ids[at : at + width]
                rows.append(own + [-1] * (width - len(own)))
                self.items.append(item_id)
                self.lengths.append(len(own))
        self.windows = np.array(rows, np.int64).reshape(-1, width)
        self.items, self.lengths = np.array(self.items, np.int64), np.array(self.lengths, np.int64)

    def find(self, vocabulary: list[bytes], ends: np.ndarray, places: np.ndarray, slack: int):
        """Yield windows, first places and whether exact, for all matches in a segment."""
        number = {w: n for n, w in enumerate(vocabulary) if w in self.words}
        own = np.array([number.get(w, -1) for w in self.words], np.int64)
        sizes = np.diff(ends, prepend=0)
        counts = np.where(own >= 0, sizes[own], 0) if len(sizes) else np.zeros(len(own), np.int64)
        absent = (self.windows >= 0) & (counts[self.windows] == 0)
        there = np.flatnonzero(~absent.any(axis=1))
        if not len(there):
            return
        windows = self.windows[there]
        rarity = np.where(windows >= 0, counts[windows], np.iinfo(np.int64).max)
        order = np.argsort(rarity, axis=1, kind="stable")
        # Postings as sorted numbers: the word, then the place, moved up to stay positive.
        reach = int(places.max()) + 4 * GAP
        postings = np.repeat(np.arange(len(ends)), sizes) * reach + places + GAP
        shortest = rarity[np.arange(len(there)), order[:, 0]]
        cuts = np.flatnonzero(np.diff(np.cumsum(shortest) // CANDIDATES_AT_ONCE)) + 1
        for rows in np.split(np.arange(len(there)), cuts):
            yield from self._intersect(rows, there, own, windows, order, ends, sizes, postings, reach, slack)

    def _intersect(self, rows, there, own, windows, order, ends, sizes, postings, reach, slack):
        """Follow the lists of some windows from the rarest word to the most common one."""
        column = order[rows, 0]
        word = own[windows[rows, column]]
        window = np.repeat(rows, sizes[word])
        within = np.arange(len(window)) - np.repeat(np.cumsum(sizes[word]) - sizes[word], sizes[word])
        found = postings[np.repeat(ends[word] - sizes[word], sizes[word]) + within]
        first = found - np.repeat(word * reach + column, sizes[word])
        exact = np.ones(len(first), bool)
        for step in range(1, windows.shape[1]):
            column = order[window, step]
            ids = windows[window, column]
            needed = ids >= 0
            place = own[ids] * reach + first + column
            near = postings[np.minimum(np.searchsorted(postings, place - slack), len(postings) - 1)]
            at = postings[np.minimum(np.searchsorted(postings, place), len(postings) - 1)] if slack else near
            keep = ~needed | ((near >= place - slack) & (near <= place + slack))
            exact = (exact & (~needed | (at == place)))[keep]
            window, first = window[keep], first[keep]
        yield there[window], first - GAP, exact


def phrase_matches(index: DataFrame, items: DataFrame, run_dir: str, slack: int = SLACK) -> DataFrame:
    """Where the phrases of ``items`` (``item_id, text``) occur in the indexed documents.

    Returns ``doc_id, item_id, start, length, exact``: neighbouring and overlapping
    exact matches of an item are one row.  Rows with ``exact`` false are near
    matches: all words of a phrase, each at most ``slack`` places from where the
    rarest one puts it.  They say nothing of documents that also have exact ones.
    """
    if not 0 <= slack < GAP // 4:
        raise ValueError(f"slack must be below {GAP // 4}")
    return reduce(
        DataFrame.unionAll,
        [
            write_table(_matches(index, Phrases([(r.item_id, r.text) for r in block]), slack), f"{run_dir}/matches-{n}")
            for n, block in enumerate(blocks(items))
        ],
    )


def _matches(index: DataFrame, phrases: Phrases, slack: int) -> DataFrame:
    shared = index.sparkSession.sparkContext.broadcast(phrases)

    def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for row in range(len(part)):
                get = lambda c: part[c][row].values
                number = lambda c: get(c).to_numpy(zero_copy_only=False).astype(np.int64)
                starts, lengths, ids = number("starts"), number("lengths"), number("doc_ids")
                found = shared.value.find(get("words").to_pylist(), number("ends"), number("places"), slack)
                for window, first, exact in found:
                    # A near match may begin a little before its document.
                    doc = np.maximum(np.searchsorted(starts, first + slack, side="right") - 1, 0)
                    spans = pd.DataFrame(
                        {
                            "doc": doc,
                            "item_id": shared.value.items[window],
                            "start": np.maximum(first - starts[doc], 0),
                            "exact": exact,
                        }
                    )
                    spans["end"] = np.minimum(first - starts[doc] + shared.value.lengths[window], lengths[doc])
                    yield from _joined(spans, ids)

    return index.mapInArrow(search, MATCHES)


def _joined(spans: pd.DataFrame, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Matches of one document, item and kind that touch each other, as one."""
    keys = ["doc", "item_id", "exact"]
    spans = spans.sort_values([*keys, "start"], kind="stable")
    new = (spans[keys] != spans[keys].shift()).any(axis=1)
    # Windows of an item are alike in length, so the one before reaches furthest.
    group = (new | (spans["start"] > spans["end"].shift())).cumsum()
    found = spans.groupby(group, sort=False).agg(
        {"doc": "first", "item_id": "first", "start": "first", "end": "max", "exact": "first"}
    )
    yield pa.RecordBatch.from_pydict(
        {
            "doc_id": ids[found["doc"]],
            "item_id": found["item_id"].to_numpy(np.int64),
            "start": found["start"].to_numpy(np.int64),
            "length": (found["end"] - found["start"]).to_numpy(np.int64),
            "exact": found["exact"].to_numpy(bool),
        }
    )


def contamination(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Per indexed document: ``n_words``, ``n_hit`` (words inside an exact match),
    ``items`` (their item ids) and ``near_items`` (items with near matches only).

    A word inside several matches counts once.  A document given twice comes out twice.
    """
    in_order = Window.partitionBy("doc_id").orderBy("start", "length", "item_id")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    distinct = matches.distinct()
    exact = (
        distinct.where("exact")
        .withColumn("reached", F.coalesce(F.max(end).over(before), F.lit(0)))
        .groupBy("doc_id")
        .agg(
            F.sum(F.greatest(end - F.greatest("start", "reached"), F.lit(0))).alias("n_hit"),
            F.collect_set("item_id").alias("items"),
        )
    )
    near = distinct.where("NOT exact").groupBy("doc_id").agg(F.collect_set("item_id").alias("near_items"))
    docs = index.select(F.explode(F.arrays_zip("doc_ids", "lengths")).alias("d")).select(
        F.col("d.doc_ids").alias("doc_id"), F.col("d.lengths").alias("n_words")
    )
    none = F.array().cast("array<long>")
    return docs.join(exact, "doc_id", "left").join(near, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.array_except(F.coalesce("near_items", none), F.coalesce("items", none)).alias("near_items"),
    )
