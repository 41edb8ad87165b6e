"""Rank all documents for each of some query texts, by dense matrix products.

A document's score for an item sums, over the item's terms, the term's weight times
its impact on the document.  Both are whole numbers.  So scores are products of two
matrices, items by terms and terms by documents, which are multiplied tile by tile.
Double precision holds whole numbers below 2^53 exactly, and a tile is narrow enough
for its sums to stay below; tiles are added up as 64-bit integers.

Only the terms of the items take part, so a document is reduced to a few numbers
once, and the text is read no more.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.llm.terms import blocks, words
from clickpath.plans.storage import write_table

NEAREST = 20
TERMS_PER_TILE = 512
DOCUMENTS_PER_TILE = 1_024
MOST_IMPACT = 1_000_000
# With this weight at most, the sums of a tile stay below 2^53.
MOST_WEIGHT = 2**53 // (TERMS_PER_TILE * MOST_IMPACT) - 1


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: ``n`` terms, and how often each term of the vocabulary occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = shared.value.get
        for part in parts:
            rows = []
            for text in part["text"]:
                found = words(text)
                ids = np.array([i for i in map(number, found) if i is not None], np.int32)
                rows.append((len(found), *np.unique(ids, return_counts=True)))
            yield pd.DataFrame(rows, columns=["n", "terms", "counts"]).assign(doc_id=part["doc_id"].to_numpy())

    return docs.select("doc_id", "text").mapInPandas(
        count, "doc_id long, n long, terms array<int>, counts array<long>"
    )


class ItemWeights:
    """The weight of each term in each item, as ``term, item, weight`` in term order."""

    def __init__(self, items: list[list[int]], term_weights: np.ndarray):
        terms = np.array([t for own in items for t in own], np.int64)
        owners = np.repeat(np.arange(len(items)), [len(own) for own in items])
        pairs, repeats = np.unique(np.stack([terms, owners]), axis=1, return_counts=True)
        self.items = len(items)
        self.terms, self.owners = pairs.reshape(2, -1)
        self.weights = repeats * term_weights[self.terms]

    def scores(self, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray, documents: int) -> np.ndarray:
        """Scores of ``documents`` for all items; ``impacts`` lists theirs by row and term."""
        total = np.zeros((self.items, documents), np.int64)
        order = np.argsort(terms, kind="stable")
        rows, terms, impacts = rows[order], terms[order], impacts[order]
        tiles = np.unique(self.terms // TERMS_PER_TILE)
        edges = np.stack([tiles, tiles + 1]) * TERMS_PER_TILE
        own, theirs = np.searchsorted(self.terms, edges).T, np.searchsorted(terms, edges).T
        for tile, (start, end), (first, last) in zip(tiles, own, theirs):
            by_document = np.zeros((TERMS_PER_TILE, documents))
            by_document[terms[first:last] % TERMS_PER_TILE, rows[first:last]] = impacts[first:last]
            weights = self.weights[start:end]
            # A term that an item repeats very often is added in several steps.
            while weights.any():
                step = np.minimum(weights, MOST_WEIGHT)
                by_item = np.zeros((self.items, TERMS_PER_TILE))
                by_item[self.owners[start:end], self.terms[start:end] % TERMS_PER_TILE] = step
                total += (by_item @ by_document).astype(np.int64)
                weights = weights - step
        return total


def best_rows(item: np.ndarray, score: np.ndarray, doc_id: np.ndarray, k: int) -> np.ndarray:
    """Rows of the ``k`` highest scores of each item, ties to the smaller ``doc_id``, best first."""
    order = np.lexsort((doc_id, -score, item))
    item = item[order]
    place = np.arange(len(item)) - np.searchsorted(item, item)
    return order[place < k]


def top_documents(counted: DataFrame, weights: ItemWeights, documents: int, terms: int, k: int) -> DataFrame:
    """Each task's ``k`` best documents per item: ``item`` (its row), ``doc_id, score``."""
    shared = counted.sparkSession.sparkContext.broadcast(weights)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        best = [np.zeros(0, np.int64)] * 3
        least = np.ones(weights.items, np.int64)
        for batch in batches:
            for at in range(0, len(batch), DOCUMENTS_PER_TILE):
                part = batch.slice(at, DOCUMENTS_PER_TILE)
                ids = part["doc_id"].to_numpy()
                # Python's numbers, as this product can exceed 64 bits.
                length = np.array([75 + 25 * n * documents // terms for n in part["n"].to_pylist()], np.int64)
                found = part["terms"].flatten().to_numpy()
                tf = part["counts"].flatten().to_numpy()
                rows = np.repeat(np.arange(len(part)), part["terms"].value_lengths().to_numpy())
                impacts = MOST_IMPACT * 1000 * tf // (1000 * tf + 12 * length[rows])
                scores = weights.scores(rows, found, impacts, len(part))
                if len(part) > k:
                    # Everything that ties with the k-th best stays in.
                    kth = np.partition(scores, len(part) - k, axis=1)[:, len(part) - k]
                    item, row = np.nonzero(scores >= np.maximum(kth, least)[:, None])
                else:
                    item, row = np.nonzero(scores >= least[:, None])
                best = [np.concatenate(c) for c in zip(best, (item, ids[row], scores[item, row]))]
                keep = best_rows(best[0], best[2], best[1], k)
                best = [c[keep] for c in best]
                counts = np.bincount(best[0], minlength=weights.items)
                full = np.flatnonzero(counts == k)
                least[full] = best[2][np.cumsum(counts)[full] - 1]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best], ["item", "doc_id", "score"])

    return counted.mapInArrow(search, "item long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, run_dir: str, k: int = NEAREST) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``.  Terms are runs of
    ASCII letters and digits and of anything beyond ASCII, A-Z lower-cased.  With N
    documents that have terms, df of them having the term, the term weighs
    ``floor(1000 ln((2N+2) / (2df+1)))``.  Its impact grows with its occurrences in the
    document and shrinks with the document's length.  Equal scores rank by
    ``doc_id``, from 1; documents that score 0 are left out.

    Null and empty texts match nothing.  Equal rows of ``items`` are one item; those
    that share an id but not the text are ranked apart.  Repeated documents all count.
    Items are taken in blocks, and documents reduced to the terms of a block are
    stored below ``run_dir``.
    """
    found = []
    for n, block in enumerate(blocks(items)):
        vocabulary: dict[bytes, int] = {}
        own = [[vocabulary.setdefault(w, len(vocabulary)) for w in words(r.text)] for r in block]
        counted = write_table(term_counts(docs, vocabulary), f"{run_dir}/terms-{n}")
        size = counted.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()
        df = np.zeros(len(vocabulary), np.int64)
        having = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
        df[having["term"].to_numpy(np.int64)] = having["count"]
        weights = np.floor(1000 * np.log((2 * size.documents + 2) / (2 * df + 1))).astype(np.int64)
        best = top_documents(counted, ItemWeights(own, weights), size.documents, max(size.terms or 0, 1), k)
        names = counted.sparkSession.createDataFrame(
            [(i, r.item_id) for i, r in enumerate(block)], "item long, item_id long"
        )
        # Many tasks may each have k documents for an item: first the best of each share.
        best = write_table(best, f"{run_dir}/best-{n}").withColumn("share", F.pmod("doc_id", F.lit(64)))
        for keys in (["item", "share"], ["item"]):
            order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
            best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found.append(best.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionAll, found)
