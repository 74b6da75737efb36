"""Token encoding and packing against the tokenizers library and exact round trips."""

from __future__ import annotations

import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stallwatch.llm import bpe, fit_packing, slack_packing

# Made-up texts: null, empty, repeated rows, special tokens, rare characters and a very long word.
TEXTS = [None, "", "same text", "same text", "It's  the\n\n end<|endoftext|>x", "äß 日本語 😀 ՘\x85 ½", "ab" * 30_000,
         "word " * 5000, "   ", "the cat sat"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1, 2) for i, t in enumerate(TEXTS)] + [(2, "same text", 1, 2), (None, "no key", 1, 2)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids int, sequence_id int").repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def ids_of(raw: bytes) -> list[int]:
    return np.frombuffer(raw, "<u4").tolist()


def test_random_texts_encode_as_the_library_does(tokenizer):
    encoder = bpe.BacktrackingBpe(json.loads(tokenizer.to_str()))
    r = random.Random(1)
    alphabet = [*map(chr, range(32, 127)), *"äöüßñé日本語😀՘ \x85\x1c\n\t\r", "<|endoftext|>", " the", "ing", "   "]
    for _ in range(3000):
        text = "".join(r.choice(alphabet) for _ in range(r.randrange(40)))
        assert ids_of(encoder.encode(text)) == tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.decode(encoder.encode(text)) == text


def test_documents_round_trip(docs, tokenizer):
    path = bpe.tokenizer_path()
    found = bpe.decode_documents(bpe.encode_documents(docs, path), path).collect()
    assert len(found) == len(TEXTS) + 2
    for row in found:
        text = "no key" if row.doc_id is None else TEXTS[row.doc_id] or ""
        assert row.text == text and ids_of(row.ids) == tokenizer.encode(text, add_special_tokens=False).ids


def test_pieces_hold_every_id_once(docs, tokenizer):
    rows = slack_packing.pack_documents(docs.dropDuplicates(["doc_id"]), bpe.tokenizer_path(), capacity=64).collect()
    for i in [*range(len(TEXTS)), None]:
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        text = "no key" if i is None else TEXTS[i] or ""
        want = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert [x for r in own for x in ids_of(r.ids)] == want and {r.doc_tokens for r in own} == {len(want)}
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
    for pieces in sequences.values():
        pieces.sort()
        assert [p[0] for p in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
    short = [s for s in sequences.values() if sum(n for _, n in s) < 64]
    assert len(short) <= docs.rdd.getNumPartitions() + 8


def test_fullest_choice_equals_brute_force():
    r = random.Random(2)
    for _ in range(500):
        lengths, room = [r.randrange(1, 40) for _ in range(r.randrange(12))], r.randrange(1, 60)
        counts = {n: lengths.count(n) for n in lengths}
        sums = {0}
        for n in lengths:
            sums |= {s + n for s in sums if s + n <= room}
        picks = slack_packing.fullest_choice(sorted(counts), counts, room)
        assert sum(n * c for n, c in picks) == max(sums) and all(c <= counts[n] for n, c in picks)


def test_best_fit_equals_brute_force():
    r = random.Random(3)
    for _ in range(500):
        capacity = r.randrange(5, 60)
        lengths = [r.randrange(1, capacity + 1) for _ in range(r.randrange(25))]
        free: list[int] = []
        for n in sorted(lengths, reverse=True):
            fitting = [f for f in free if f >= n]
            if fitting:
                free.remove(min(fitting))
            free.append((min(fitting) if fitting else capacity) - n)
        bins = fit_packing.best_fit_decreasing(lengths, capacity)
        assert sorted(capacity - sum(lengths[i] for i in b) for b in bins) == sorted(free)


def test_matrix_rows_restart_positions(docs, tokenizer):
    rows = fit_packing.pack_matrix_rows(docs.filter("doc_id <> 2"), bpe.tokenizer_path(), capacity=128).collect()
    parts: dict[int, list] = {}
    for r in rows:
        ids, positions = ids_of(r.token_ids), ids_of(r.position_ids)
        assert len(ids) == len(positions) == 128
        for doc, start, a, b in zip(r.doc_ids, r.doc_starts, r.cu_seqlens, r.cu_seqlens[1:]):
            assert positions[a:b] == list(range(b - a))
            parts.setdefault(doc, []).append((start, ids[a:b]))
    for i, text in enumerate(TEXTS):
        if i != 2:
            want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 50256]
            assert [x for _, ids in sorted(parts[i]) for x in ids] == want
            assert len(want) > 128 or len(parts[i]) == 1


def test_empty_table(docs):
    none = docs.filter(F.lit(False))
    assert bpe.token_digests(none, bpe.tokenizer_path()).count() == 0
    assert slack_packing.pack_documents(none, bpe.tokenizer_path()).count() == 0
    assert fit_packing.pack_matrix_rows(none, bpe.tokenizer_path()).count() == 0


@pytest.mark.parametrize("space", [" ", "\n"])
def test_very_long_white_space(spark, tokenizer, space):
    text = "a" + space * 2_000_000 + "b"
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    want = tokenizer.encode(text, add_special_tokens=False).ids
    pieces = sorted(slack_packing.pack_documents(docs, bpe.tokenizer_path()).collect(), key=lambda r: r.start)
    assert [i for p in pieces for i in ids_of(p.ids)] == [*want, 1]
    rows = sorted(fit_packing.pack_matrix_rows(docs, bpe.tokenizer_path()).collect(), key=lambda r: r.doc_starts[0])
    assert [i for r in rows for i in ids_of(r.token_ids)[:r.cu_seqlens[-1]]] == [*want, 50256]
