"""How the tokens of two tokenizers line up, in each document and across the corpus.

Both tokenizers cut the same bytes, so a token of one overlaps one or more of the
other.  Every overlap links two token ids.  A first pass over the corpus counts
the linked id pairs; a second one aligns the documents again and looks up how
common their links are, for example to carry embeddings over to a new vocabulary.

The distinct pairs get places in a minimal perfect hash.  So the counts of a task
are a plain vector, the vectors of all tasks are summed in a tree, and a lookup
needs no search.  The hash cannot tell a pair that it does not hold, so each place
keeps its pair to compare with.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickpath.plans.storage import write_table

# How byte-level vocabularies split a text before they join bytes.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A blank between two characters that are no white space.
WORD_START = re.compile(r" (?<=\S )(?=\S)")
CHARACTERS_AT_ONCE = 1_000_000
MOST_CACHED_WORDS = 200_000
# Pairs in one hash table: about 35 bytes each, in every Python worker.
PAIRS_AT_ONCE = 2_000_000
SLICE = 1 << 16
FAN_IN = 16

SUMS = ["n_best", "count_sum"]


def byte_level_tokens(path: str) -> dict[bytes, int]:
    """The ordinary tokens of a byte-level vocabulary, as bytes.

    Such files write printable bytes as themselves and the others, in order, as
    the characters from 256 on.
    """
    tokenizer = Tokenizer.from_file(path)
    special = {str(t.content) for t in tokenizer.get_added_tokens_decoder().values()}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {
        bytes(byte[c] for c in token): i
        for token, i in tokenizer.get_vocab().items()
        if token not in special
    }


class TwoTokenizers:
    """A byte-level and a piece tokenizer, both given a blank and the text.

    Neither joins text across a single blank between two words.  A text's ids are
    therefore those of its words in order, and words seen before come from a
    dictionary of bounded size.
    """

    def __init__(self, byte_level_path: str, pieces_path: str):
        tokens = byte_level_tokens(byte_level_path)
        self.first = tiktoken.Encoding("first", pat_str=PRE_TOKENS, mergeable_ranks=tokens, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self.pieces = [self._piece_bytes(i) for i in range(self.second.get_piece_size())]
        self.first_sizes = np.zeros(max(tokens.values()) + 1, np.int64)
        self.first_sizes[list(tokens.values())] = [len(t) for t in tokens]
        self.second_sizes = np.array([len(p) for p in self.pieces], np.int64)
        most = max(len(self.first_sizes), len(self.second_sizes))
        self.id_type = np.dtype("<u2" if most <= 1 << 16 else "<u4")
        self.words: dict[str, tuple[bytes, bytes] | None] = {}

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        if self.second.is_byte(i):
            return bytes([int(piece[3:-1], 16)])
        return piece.replace("▁", " ").encode()

    def _learn(self, words: list[str]) -> dict[str, tuple[bytes, bytes] | None]:
        """Both ids of new words; None for one that the piece tokenizer does not give back."""
        # White space at the end of a text would run into the next word's blank.
        words = sorted(words, key=lambda w: w[0].isspace() or w[-1].isspace())
        plain = next((i for i, w in enumerate(words) if w[0].isspace() or w[-1].isspace()), len(words))
        texts = ["".join([f" {w}" for w in words[:plain]]), *[f" {w}" for w in words[plain:]]]
        first = np.array([i for t in texts for i in self.first.encode_ordinary(t)], np.int64)
        second = self.second.encode(words, num_threads=1)
        codes = [f" {w}".encode() for w in words]
        pieces = list(chain.from_iterable(second))
        cuts = np.searchsorted(np.cumsum(self.first_sizes[first]), np.cumsum([len(c) for c in codes])) + 1
        width = self.id_type.itemsize
        learnt = {}
        for ids, ends in ((first, cuts), (pieces, np.cumsum([len(ids) for ids in second]))):
            ids, ends = np.array(ids, self.id_type).tobytes(), (ends * width).tolist()
            for word, start, end in zip(words, [0, *ends], ends):
                learnt[word] = (*learnt.get(word, ()), ids[start:end])
        if b"".join([self.pieces[i] for i in pieces]) != b"".join(codes):
            for word, code, ids in zip(words, codes, second):
                if b"".join([self.pieces[i] for i in ids]) != code:
                    learnt[word] = None
        return learnt

    def encode(self, texts: list[str | None]) -> Iterator[tuple[bytes, bytes]]:
        """Both ids of each text; none if the text is null, empty or not given back."""
        split = [WORD_START.split(t) if t else [] for t in texts]
        words = set().union(*split)
        known = {w: self.words[w] for w in words if w in self.words}
        learnt = self._learn([w for w in words if w not in known])
        if len(self.words) + len(learnt) > MOST_CACHED_WORDS:
            self.words.clear()
        self.words |= learnt
        known |= learnt
        for text in split:
            ids = [known[w] for w in text]
            if ids and None not in ids:
                yield b"".join([a for a, _ in ids]), b"".join([b for _, b in ids])
            else:
                yield b"", b""


@cache
def two_tokenizers(paths: tuple[str, str]) -> TwoTokenizers:
    """One pair per Python worker, which keeps the words of its earlier tasks."""
    return TwoTokenizers(*paths)


def in_parts(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Start and end of runs of rows whose sizes add up to about ``most``."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // most)) + 1
    return zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)])


def encoded(docs: DataFrame, tokenizers: tuple[str, str]) -> DataFrame:
    """``doc_id`` and the ids of every text under both tokenizers, ``a`` and ``b``."""

    def encode(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = two_tokenizers(tokenizers)
        for part in parts:
            texts = part["text"].tolist()
            for start, end in in_parts(np.array([len(t or "") for t in texts]), CHARACTERS_AT_ONCE):
                ids = pd.DataFrame(both.encode(texts[start:end]), columns=["a", "b"])
                yield ids.assign(doc_id=part["doc_id"].to_numpy()[start:end])

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, a binary, b binary")


class Alignment:
    """The tokens of some documents, laid end to end, and the places where they end.

    ``links`` are the overlapping tokens as ``a << 32 | b``, in text order: one for
    each stretch between two neighbouring places where a token of either ends.
    """

    def __init__(self, both: TwoTokenizers, rows: pa.RecordBatch):
        self.a, self.a_cuts = self._ids(rows["a"], both.id_type)
        self.b, self.b_cuts = self._ids(rows["b"], both.id_type)
        a_ends, b_ends = np.cumsum(both.first_sizes[self.a]), np.cumsum(both.second_sizes[self.b])
        marks = np.zeros(a_ends[-1] + 1 if len(a_ends) else 1, np.uint8)
        marks[a_ends] += 1
        marks[b_ends] += 2
        ends = np.flatnonzero(marks)
        kinds = marks[ends]
        a_here, b_here = kinds & 1, kinds >> 1
        a_before, b_before = np.cumsum(a_here, dtype=np.int64) - a_here, np.cumsum(b_here, dtype=np.int64) - b_here
        self.links = self.a[a_before].astype(np.int64) << 32 | self.b[b_before]
        # Documents end where tokens of both end.
        self.a_closes, self.b_closes = marks[a_ends] == 3, marks[b_ends] == 3
        to_document = np.concatenate([[0], a_ends])[self.a_cuts]
        self.link_cuts = np.searchsorted(ends, to_document, side="right")
        self.group_cuts = self.totals(self.a_closes, self.a_cuts)[1]

    @staticmethod
    def _ids(column: pa.Array, id_type: np.dtype) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a binary column, and where each row's end among them."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        ids = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(id_type)
        return ids, (offsets - offsets[0])[1:] // id_type.itemsize

    @staticmethod
    def totals(values: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sums of ``values`` between the cuts, and up to each of them."""
        up_to = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[cuts]
        return np.diff(up_to, prepend=0), up_to

    def groups(self, printed: dict[str, np.ndarray]) -> pa.Array:
        """Every document's groups as ``a1,a2|b1;a3|b2,b3``."""
        parts = np.empty(len(self.a) + len(self.b), printed[","].dtype)
        a_closed, b_closed = np.flatnonzero(self.a_closes) + 1, np.flatnonzero(self.b_closes) + 1
        a_group = np.cumsum(self.a_closes) - self.a_closes
        b_group = np.cumsum(self.b_closes) - self.b_closes
        # A group's first ids come after all earlier groups, its second ones after the first.
        a_at = np.arange(len(self.a)) + np.concatenate([[0], b_closed])[a_group]
        b_at = np.arange(len(self.b)) + a_closed[b_group]
        parts[a_at] = np.where(self.a_closes, printed["|"][self.a], printed[","][self.a])
        parts[b_at] = np.where(self.b_closes, printed[";"][self.b], printed[","][self.b])
        letters = parts.view(np.uint8)
        used = letters != 0
        ends = np.concatenate([[0], np.cumsum(used.reshape(len(parts), -1).sum(axis=1))])
        ends = ends[self.a_cuts + self.b_cuts]
        # Each document's last ; goes.
        filled = np.diff(ends, prepend=0) > 0
        letters = letters[used]
        keep = np.ones(len(letters), bool)
        keep[ends[filled] - 1] = False
        offsets = np.concatenate([[0], ends - np.cumsum(filled)]).astype(np.int64)
        text = pa.py_buffer(letters[keep].tobytes())
        return pa.LargeStringArray.from_buffers(len(ends), pa.py_buffer(offsets.tobytes()), text).cast(pa.string())


def alignments(
    both: TwoTokenizers, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, Alignment]]:
    for batch in batches:
        sizes = np.diff(np.frombuffer(batch["a"].cast(pa.large_binary()).buffers()[1], np.int64))[: len(batch)]
        for start, end in in_parts(sizes, CHARACTERS_AT_ONCE):
            rows = batch.slice(start, end - start)
            yield rows, Alignment(both, rows)


class PairHash:
    """A minimal perfect hash of distinct numbers: each has a place of its own in 0 .. n-1.

    Numbers that are alone in their slot of the first level stay there; the others
    go on to the next level, and so on.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.keys = np.zeros(len(keys), np.int64)
        placed = 0
        while len(keys):
            size = 2 * len(keys)
            slots = self._slots(keys, len(self.levels), size)
            alone = np.bincount(slots, minlength=size)[slots] == 1
            level = np.full(size, -1, np.int32)
            level[slots[alone]] = np.arange(placed, placed + alone.sum())
            self.keys[level[slots[alone]]] = keys[alone]
            self.levels.append(level)
            placed += alone.sum()
            keys = keys[~alone]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        """Mixed bits of the keys, another mixture on every level."""
        x = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            x = (x ^ (x >> np.uint64(31))) * np.uint64(factor)
        return ((x ^ (x >> np.uint64(31))) % np.uint64(size)).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each number, or -1 for one that is not in the hash."""
        found = np.full(len(keys), -1, np.int64)
        rest = np.arange(len(keys))
        for n, level in enumerate(self.levels):
            found[rest] = level[self._slots(keys[rest], n, len(level))]
            rest = rest[found[rest] < 0]
        held = np.flatnonzero(found >= 0)
        found[held[self.keys[found[held]] != keys[held]]] = -1
        return found


def linked_pairs(tokens: DataFrame, tokenizers: tuple[str, str]) -> DataFrame:
    """First pass: id pairs and their numbers of links, one or more rows per task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = two_tokenizers(tokenizers)
        pairs, links = np.zeros(0, np.int64), np.zeros(0, np.int64)
        row = lambda: pa.RecordBatch.from_pydict({"pairs": [pairs], "links": [links]})
        for _, aligned in alignments(both, batches):
            new, counts = np.unique(aligned.links, return_counts=True)
            merged, at = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            total = np.zeros(len(merged), np.int64)
            np.add.at(total, at, np.concatenate([links, counts]))
            pairs, links = merged, total
            if len(pairs) > PAIRS_AT_ONCE:
                yield row()
                pairs, links = pairs[:0], links[:0]
        yield row()

    return tokens.mapInArrow(count, "pairs array<long>, links array<long>")


def summed_in_tree(vectors: DataFrame, branches: int) -> DataFrame:
    """Sum vectors given as rows of ``branch, slice, values``, ``FAN_IN`` of them at a time."""

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(v, np.int64) for v in rows["values"]], axis=0)
        return rows[:1].assign(values=[total.tobytes()])

    while branches > 1:
        branches = -(-branches // FAN_IN)
        near = vectors.withColumn("branch", F.pmod("branch", F.lit(branches)))
        vectors = near.groupBy("branch", "slice").applyInPandas(add, vectors.schema)
    return vectors


def corpus_counts(counted: DataFrame, hashed: PairHash, run_dir: str) -> np.ndarray:
    """How many links each hashed pair has in all rows of :func:`linked_pairs`."""
    shared = counted.sparkSession.sparkContext.broadcast(hashed)

    def dense(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(shared.value.keys), np.int64)
        for part in parts:
            for pairs, links in zip(part["pairs"], part["links"]):
                at = shared.value.places(pairs)
                total[at[at >= 0]] += links[at >= 0]
        slices = [total[at : at + SLICE].tobytes() for at in range(0, len(total), SLICE)]
        branch = TaskContext.get().partitionId()
        yield pd.DataFrame({"branch": branch, "slice": range(len(slices)), "values": slices})

    vectors = write_table(counted.mapInPandas(dense, "branch int, slice int, values binary"), run_dir)
    branches = (vectors.agg(F.max("branch")).first()[0] or 0) + 1
    slices = summed_in_tree(vectors, branches).toPandas().sort_values("slice")
    return np.frombuffer(b"".join(slices["values"]), np.int64)


def aligned_documents(docs: DataFrame, tokenizers: tuple[str, str], run_dir: str) -> DataFrame:
    """Align every text under a byte-level tokenizer (A) and a piece tokenizer (B).

    ``docs`` has ``doc_id`` and ``text``; other columns are left out.  ``tokenizers``
    names the two files.  Both encode a blank and the text.  Returns per document
    ``n_a`` and ``n_b`` (tokens), ``n_groups`` (stretches between places where
    tokens of both end), ``groups`` (their ids, ``a1,a2|b1;a3|b2,b3``), ``n_links``
    (overlapping tokens), ``count_sum`` (how many links of the corpus have the same
    two ids, summed over the links) and ``n_best`` (links to the A id that is the
    most common one for their B id; ties count).

    A text that is null, empty, or that a tokenizer cannot give back byte by byte
    has no tokens: its numbers are 0 and ``groups`` is empty.  Repeated rows are
    documents of their own.

    The ids are stored below ``run_dir``, so texts are tokenized once.  A hash table
    holds about ``PAIRS_AT_ONCE`` pairs.  If the corpus has more, they are dealt to
    several tables by their B id, and documents are looked up in one after the other.
    """
    context = docs.sparkSession.sparkContext
    tokens = write_table(encoded(docs, tokenizers), f"{run_dir}/tokens")
    counted = write_table(linked_pairs(tokens, tokenizers), f"{run_dir}/linked")
    pairs = write_table(counted.select(F.explode("pairs").alias("pair")).distinct(), f"{run_dir}/pairs")
    tables = max(1, -(-pairs.count() // PAIRS_AT_ONCE))
    found = tokens.select("*", *[F.lit(0).cast("long").alias(c) for c in SUMS])
    for n in range(tables):
        b_id = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
        own = pairs.where(F.pmod(F.xxhash64(b_id), F.lit(tables)) == n)
        hashed = PairHash(own.toPandas()["pair"].to_numpy(np.int64))
        counts = corpus_counts(counted, hashed, f"{run_dir}/counts-{n}")
        b = hashed.keys & 0xFFFFFFFF
        most = np.zeros(b.max(initial=0) + 1, np.int64)
        np.maximum.at(most, b, counts)
        table = context.broadcast((hashed, np.stack([counts == most[b], counts], axis=1)))
        if n + 1 < tables:
            found = write_table(with_link_counts(found, tokenizers, table), f"{run_dir}/found-{n}")
    return with_link_counts(found, tokenizers, table, last=True)


def with_link_counts(tokens: DataFrame, tokenizers: tuple[str, str], table, last: bool = False) -> DataFrame:
    """Second pass: align the documents again and add what ``table`` knows of their links.

    ``table`` is a broadcast of a hash and, by place, whether a pair is its B id's
    most common one and its count.  With ``last``, the ids make way for the numbers
    and groups of each document.
    """

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = two_tokenizers(tokenizers)
        ids = range(max(len(both.first_sizes), len(both.second_sizes)))
        printed = {end: np.array([f"{i}{end}" for i in ids], "S") for end in ",|;"} if last else {}
        hashed, values = table.value
        for rows, aligned in alignments(both, batches):
            at = hashed.places(aligned.links)
            known = (at >= 0)[:, None] * values[at] if len(values) else np.zeros((len(at), 2), np.int64)
            sums = [
                aligned.totals(known[:, i], aligned.link_cuts)[0] + rows[c].to_numpy() for i, c in enumerate(SUMS)
            ]
            out = {"doc_id": rows["doc_id"]}
            if last:
                cuts = (aligned.a_cuts, aligned.b_cuts, aligned.group_cuts, aligned.link_cuts)
                out |= zip(("n_a", "n_b", "n_groups", "n_links"), [np.diff(c, prepend=0) for c in cuts])
                out |= {**dict(zip(SUMS, sums)), "groups": aligned.groups(printed)}
            else:
                out |= {"a": rows["a"], "b": rows["b"], **dict(zip(SUMS, sums))}
            yield pa.RecordBatch.from_pydict(out)

    schema = "doc_id long, a binary, b binary, n_best long, count_sum long"
    if last:
        schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    return tokens.mapInArrow(look_up, schema)
