"""Pack tokenized documents into fixed-length training sequences by best-two-fit.

Documents become pieces of at most one sequence; pieces then share sequences
with as little unused room as possible.  How pieces combine depends on their
lengths alone, and there are at most ``capacity`` lengths.  So the plan is made
from the number of pieces of each length: a small table, whatever the corpus.
"""

from __future__ import annotations

import codecs
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from clickpath.plans.storage import write_table

CAPACITY = 2048
SPREAD = 64
# About 180 bytes each, kept in every Python worker, at most twice as many.
MOST_CACHED_WORDS = 150_000
BYTES_AT_ONCE = 1_000_000
PARTS_AT_ONCE = 1_000
# Byte-level vocabularies write each byte as one character: printable ones as themselves, the
# others as those from U+0100 on.  The blank stays here, since it separates words.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_OTHERS = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_CHARACTERS = "".join(
    chr(byte if byte in _PRINTABLE or byte == 0x20 else 0x100 + _OTHERS.index(byte)) for byte in range(256)
)


class WordTokenizer:
    """Token ids of texts, looked up word by word.

    For a tokenizer that never joins text across white space and marks the ends
    of words, a text's ids are those of its words in order.  Most words are Latin
    letters, perhaps before punctuation, and the ids of both parts follow each
    other.  So each different part of many texts is looked up once, with letters
    in lower case; any other word is a part of its own.

    Parts seen before come from a dictionary.  Once it is full, a new one is begun,
    and the full one stays until that is full too, so parts in use are not forgotten.
    New parts are encoded together.  Plain ones need no normalising and no pattern
    to split them, and skip both.
    """

    WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<end>[!-&(-/:;=-@\[-`{-~]*)$"
    PLAIN = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+|[!-&(-/:;=-@\[-`{-~]+")

    def __init__(self, path: str, word_end: str = "</w>"):
        self.tokenizer = Tokenizer.from_file(path)
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(word_end)]] = True
        self.ids: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}

    def _learn(self, parts: list[bytes]) -> dict[bytes, bytes]:
        learnt = {}
        plain = [part for part in parts if self.PLAIN.fullmatch(part)]
        for at in range(0, len(plain), PARTS_AT_ONCE):
            some = plain[at : at + PARTS_AT_ONCE]
            text = codecs.charmap_decode(b" ".join(some), "strict", BYTE_CHARACTERS)[0]
            ids = np.array(self.plain.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            ids = ids.tobytes()
            learnt |= {part: ids[s:e] for part, s, e in zip(some, [0, *ends], ends)}
        other = [(part, part.decode("utf-8", "replace")) for part in parts if part not in learnt]
        if other:
            found = self.tokenizer.encode(" ".join(text for _, text in other), add_special_tokens=False)
            # Tokens belong to the word in which they start.
            starts = np.fromiter((start for start, _ in found.offsets), np.int64, len(found.ids))
            reach = np.cumsum([len(text) + 1 for _, text in other])
            ends = (4 * np.searchsorted(starts, reach)).tolist()
            ids = np.array(found.ids, "<u4").tobytes()
            learnt |= {part: ids[s:e] for (part, _), s, e in zip(other, [0, *ends], ends)}
        return learnt

    def _ids_of_parts(self, parts: list[bytes]) -> list[bytes]:
        """The ids of each of ``parts``, which are all different."""
        known = dict(zip(parts, map(self.ids.get, parts)))
        missing = [part for part, ids in known.items() if ids is None]
        added = {part: self.earlier[part] for part in missing if part in self.earlier}
        added |= self._learn([part for part in missing if part not in added])
        known |= added
        if len(self.ids) + len(added) > MOST_CACHED_WORDS:
            self.earlier, self.ids = self.ids, {}
        self.ids |= added
        return list(known.values())

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers.

        Texts are taken together up to ``BYTES_AT_ONCE``, so that each of their
        words is looked up once.
        """
        waiting, size = [], 0
        for text in texts:
            waiting.append((text or "").encode("utf-8", "surrogatepass"))
            size += len(waiting[-1])
            if size >= BYTES_AT_ONCE:
                yield from self._encode(waiting)
                waiting, size = [], 0
        yield from self._encode(waiting)

    def _encode(self, texts: list[bytes]) -> Iterator[bytes]:
        words = pc.ascii_split_whitespace(pa.array(texts, pa.large_binary()).view(pa.large_string()))
        places = words.values.dictionary_encode()
        different = places.dictionary
        split = pc.extract_regex(different, self.WORD)
        letters = pc.coalesce(pc.utf8_lower(pc.struct_field(split, "letters")), different)
        ends = pc.coalesce(pc.struct_field(split, "end"), pa.scalar("", different.type))
        parts = pa.concat_arrays([letters, ends]).dictionary_encode()
        spelt = parts.dictionary.view(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self._ids_of_parts(spelt), pa.large_binary()).take(parts.indices)
        nothing = pa.scalar(b"", ids.type)
        ids = pc.binary_join_element_wise(ids[: len(different)], ids[len(different) :], nothing)
        ids = ids.take(places.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), nothing)
        return (text.as_py() for text in joined)


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, which keeps the words of its earlier tasks."""
    return WordTokenizer(path)


def tokenized_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int = 0, capacity: int = CAPACITY
) -> DataFrame:
    """Cut every document's token ids, closed by ``end_id``, into pieces.

    Returns ``doc_id, piece`` (from 0), ``start`` (ids before the piece),
    ``length`` and ``ids`` (little-endian unsigned 32-bit numbers).  Only the
    last piece of a document can be shorter than ``capacity``.  A null or blank
    text gives one piece that holds just ``end_id``.
    """
    end = np.array([end_id], "<u4").tobytes()

    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_tokenizer(tokenizer_path)
        columns = ["doc_id", "piece", "start", "length", "ids"]
        for part in parts:
            rows, size = [], 0
            for doc_id, ids in zip(part["doc_id"], words.encode(part["text"])):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(own) // 4, own))
                size += len(ids)
                if size >= 4 * BYTES_AT_ONCE:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=columns)

    return docs.select("doc_id", "text").mapInPandas(
        batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def best_two_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """Plan sequences for ``counts[length]`` pieces of each length.

    A sequence is filled greedily with the longest piece that fits.  Then its
    smallest piece makes way for two unused ones if they fill the room better.
    A filled sequence is repeated for as long as its pieces last.

    Returns ``(repeats, {length: pieces in each})`` per kind of sequence.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    lengths = sorted(left)
    plan = []
    while lengths:
        inside: dict[int, int] = {}
        gap = capacity
        at = bisect_right(lengths, gap) - 1
        while at >= 0:
            n = lengths[at]
            take = min(gap // n, left[n])
            if take:
                inside[n] = take
                gap -= take * n
            at = min(at, bisect_right(lengths, gap)) - 1
        smallest = min(inside)
        if gap and len(lengths) > 1 and sum(inside.values()) > 1:
            pair = _closest_pair(lengths, left, inside, gap + smallest)
            if pair and sum(pair) > smallest:
                inside[smallest] -= 1
                for n in pair:
                    inside[n] = inside.get(n, 0) + 1
                inside = {n: c for n, c in inside.items() if c}
        repeats = min(left[n] // c for n, c in inside.items())
        plan.append((repeats, inside))
        for n, c in inside.items():
            left[n] -= repeats * c
            if not left[n]:
                del left[n]
                lengths.remove(n)
    return plan


def _closest_pair(lengths, left, inside, room) -> tuple[int, int] | None:
    """Two unused pieces whose lengths add up to the most that ``room`` allows."""
    best, low, high = None, 0, bisect_right(lengths, room) - 1
    free = [left[n] - inside.get(n, 0) for n in lengths[: high + 1]]
    while low <= high:
        total = lengths[low] + lengths[high]
        if not free[high] or total > room:
            high -= 1
        elif not free[low] or (low == high and free[low] < 2):
            low += 1
        else:
            if best is None or total > sum(best):
                best = (lengths[low], lengths[high])
            if total == room:
                break
            low += 1
    return best


def packed(pieces: DataFrame, run_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """Place pieces into sequences of at most ``capacity`` tokens.

    ``pieces`` has ``doc_id, piece, length``; other columns stay.  Adds
    ``sequence_id`` and ``offset``, the piece's place there, without gaps; both
    replace columns of those names.

    Pieces of one length are interchangeable, so each takes the next place of
    its length.  Places are numbered within ``length`` and one of ``SPREAD``
    hash shares of the documents, so a very common length is numbered by many
    tasks.  A table below ``run_dir`` holds ``pieces`` meanwhile.
    """
    share = F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int")
    pieces = write_table(
        pieces.drop("sequence_id", "offset").withColumn("share", share), f"{run_dir}/pieces"
    )
    counted = pieces.groupBy("length", "share").count().toPandas().sort_values(["length", "share"])
    counted["before"] = counted.groupby("length")["count"].cumsum() - counted["count"]
    before = np.zeros((capacity + 1, SPREAD), np.int64)
    before[counted["length"], counted["share"]] = counted["before"]

    plan = best_two_fit(counted.groupby("length")["count"].sum().to_dict(), capacity)
    used, first, places = {}, 0, []
    for repeats, inside in plan:
        offset = 0
        for length, each in sorted(inside.items(), reverse=True):
            places.append((length, used.get(length, 0), each, first, offset))
            used[length] = used.get(length, 0) + repeats * each
            offset += length * each
        first += repeats
    places = np.array(sorted(places), np.int64).reshape(-1, 5)
    # One sortable number per place range: the length, then the rank it starts at.
    keys = places[:, 0] << 48 | places[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, share: pd.Series, row: pd.Series) -> pd.DataFrame:
        length = length.to_numpy(np.int64)
        rank = before[length, share.to_numpy()] + row.to_numpy(np.int64) - 1
        at = places[np.searchsorted(keys, length << 48 | rank, side="right") - 1]
        sequence, position = np.divmod(rank - at[:, 1], at[:, 2])
        return pd.DataFrame(
            {"sequence_id": at[:, 3] + sequence, "offset": at[:, 4] + position * length}
        )

    order = Window.partitionBy("length", "share").orderBy("doc_id", "piece")
    return (
        pieces.withColumn("row", F.row_number().over(order))
        .withColumn("place", place("length", "share", "row"))
        .select(*[c for c in pieces.columns if c != "share"], "place.*")
    )
