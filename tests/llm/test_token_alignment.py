"""Alignment of two tokenizers: against tokenizing and comparing whole texts one by one."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from clickpath.llm import token_alignment


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def one_by_one(texts, tokenizers):
    """The expected rows: (n_a, n_b, n_groups, n_links, n_best, count_sum, groups) per text."""
    first = Tokenizer.from_file(tokenizers[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizers[1])
    token_bytes = {i: t for t, i in token_alignment.byte_level_tokens(tokenizers[0]).items()}

    def piece_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    def spans(ids, size):
        at, out = 0, []
        for i in ids:
            out.append((i, at, at + len(size(i))))
            at = out[-1][2]
        return out

    links, groups, tokens = [], [], []
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        joined = b"".join(map(token_bytes.get, a)), b"".join(map(piece_bytes, b))
        if joined != (f" {text}".encode(),) * 2:
            a = b = []
        a, b = spans(a, token_bytes.get), spans(b, piece_bytes)
        tokens.append((len(a), len(b)))
        links.append([(i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f)])
        cuts = sorted({0} | ({e for *_, e in a} & {e for *_, e in b}))
        inside = lambda ids, s, e: ",".join(str(i) for i, t, _ in ids if s <= t < e)
        groups.append([f"{inside(a, s, e)}|{inside(b, s, e)}" for s, e in zip(cuts, cuts[1:])])
    counts = Counter(pair for found in links for pair in found)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [
        (
            *tokens[n],
            len(groups[n]),
            len(found),
            sum(counts[p] == best[p[1]] for p in found),
            sum(counts[p] for p in found),
            ";".join(groups[n]),
        )
        for n, found in enumerate(links)
    ]


def texts():
    rng = random.Random(4)
    parts = ["the", "token", "izer", "Größe", "日本語", "1984", "\n", "\t", " ", "  ", "'s", ".", "é", " ", "\x1c"]
    odd = [None, "", " ", "\n", "▁", "<s> </s> <|endoftext|>", "a  b", " a", "a ", "\n a \n b", "x" * 300, "word " * 200]
    return odd + odd + ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(150)]


COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]


@pytest.mark.parametrize("pairs_at_once", [token_alignment.PAIRS_AT_ONCE, 100])
def test_equals_comparing_every_two_tokens(documents, run_dir, tokenizers, monkeypatch, pairs_at_once):
    monkeypatch.setattr(token_alignment, "PAIRS_AT_ONCE", pairs_at_once)
    docs = documents(texts()).withColumnRenamed("source", "n_a").repartition(5)
    found = token_alignment.aligned_documents(docs, tokenizers, run_dir).orderBy("doc_id").collect()
    assert [tuple(row[c] for c in COLUMNS) for row in found] == one_by_one(texts(), tokenizers)


def test_no_documents(documents, run_dir, tokenizers):
    empty = documents(["a"]).where("false")
    assert token_alignment.aligned_documents(empty, tokenizers, run_dir).count() == 0


def test_every_number_has_its_own_place():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 48, 50_000))
    hashed = token_alignment.PairHash(keys[::2])
    assert sorted(hashed.places(keys[::2])) == list(range(len(keys[::2])))
    assert (hashed.places(keys[1::2]) == -1).all()


def test_vectors_are_summed_over_many_branches(spark):
    ones = np.ones(3, np.int64).tobytes()
    rows = [(branch, part, ones) for branch in range(300) for part in range(2)]
    vectors = spark.createDataFrame(rows, "branch int, slice int, values binary")
    found = token_alignment.summed_in_tree(vectors, 300).collect()
    assert {(r.slice, tuple(np.frombuffer(r["values"], np.int64))) for r in found} == {(0, (300,) * 3), (1, (300,) * 3)}
