"""Byte-level BPE encoding by backtracking over longest matches, and decoding by an offset table.

Merging pairs by rank, as BPE is defined, revisits a word many times.  The same
ids come from one pass: take the longest token at each position (an
Aho-Corasick automaton finds it), keep it only if it is *compatible* with the
token before it, and otherwise try its next shorter prefix or step back.  Two
neighbours are compatible when merging their joined bytes by rank would leave
the boundary between them in place; that depends on the pair alone, so it is
kept in a table.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from stallwatch.llm.tasks import column_rows, record_batches, worker_cached

# How byte-level BPE splits text before merging; {L} and {N} stand for letters and digits.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{l}{n}]+|\s+(?!\S)|\s+"


def tokenizer_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_symbols() -> dict[str, int]:
    """The printable character that vocabulary files write for each byte, mapped back to the byte.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, take the characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


# Texts of these characters only are split by a pattern that names its letters, which is faster.
COMMON = re.compile("[\\t-\\r -~\u00c0-\u024f\u2010-\u2027]*")
COMMON_SPLIT = re.compile(SPLIT.format(L="[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]", N="[0-9]",
                                       l="A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f", n="0-9"))


def split_pattern(without: str = "") -> regex.Pattern:
    """The split pattern; characters in ``without`` count as neither letter nor digit."""
    if not without:
        return regex.compile(SPLIT.format(L=r"\p{L}", N=r"\p{N}", l=r"\p{L}", n=r"\p{N}"))
    letters, digits = rf"[\p{{L}}--[{without}]]", rf"[\p{{N}}--[{without}]]"
    return regex.compile("(?V1)" + SPLIT.format(L=letters, N=digits, l=letters, n=digits))


def newer_letters() -> frozenset[str]:
    """Letters and digits of the regex module that this Python's Unicode data doesn't know.

    The regex module may follow a newer Unicode version than tokenizers do.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    return frozenset(c for c in regex.findall(r"[\p{L}\p{N}]", every) if unicodedata.category(c) == "Cn")


class WordCache(dict):
    """Encoded words by word; a missing one is encoded, and all are forgotten when there are too many."""

    def __init__(self, encode: Callable[[str], bytes], most: int) -> None:
        super().__init__()
        self.encode, self.most = encode, most

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(word) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[word] = ids
        return ids


class TokenTable:
    """Tokens of a byte-level BPE vocabulary in the JSON format of the tokenizers library, and decoding."""

    def __init__(self, model: dict) -> None:
        symbols = byte_symbols()
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.ids = {"".join(chr(symbols[c]) for c in name): i for name, i in model["model"]["vocab"].items()
                    if name not in self.special}
        pieces = [b""] * (max([*self.ids.values(), *self.special.values()]) + 1)
        for text, i in self.ids.items():
            pieces[i] = text.encode("latin-1")
        for text, i in self.special.items():
            pieces[i] = text.encode()
        # All tokens' bytes end to end, and where each begins.
        self.blob = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int64)

    def decode(self, ids: bytes) -> str:
        """The text of ids, special tokens included; bytes that aren't UTF-8 become U+FFFD."""
        tokens = np.frombuffer(ids, dtype="<u4")
        starts = self.offsets[tokens]
        lengths = self.offsets[tokens + 1] - starts
        ends = np.cumsum(lengths)
        if not len(tokens):
            return ""
        # Each output byte's place in the blob: its token's start plus its place in the token.
        places = np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])
        return self.blob[places].tobytes().decode("utf-8", errors="replace")


class BacktrackingBpe(TokenTable):
    """Encoder for a byte-level BPE vocabulary."""

    def __init__(self, model: dict, cached_words: int = 200_000) -> None:
        super().__init__(model)
        symbols = byte_symbols()
        as_bytes = lambda s: "".join(chr(symbols[c]) for c in s)
        self.length = [0] * (len(self.offsets) - 1)
        for text, i in self.ids.items():
            self.length[i] = len(text)
        self.longest = max(self.length)

        # A merged token's rank is its id: vocabularies list the bytes first, then merges in order.
        self.joined: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        for merge in model["model"]["merges"]:
            left, right = (as_bytes(s) for s in (merge.split(" ") if isinstance(merge, str) else merge))
            pair = self.ids[left], self.ids[right]
            self.joined[pair] = self.ids[left + right]
            self.halves.setdefault(self.ids[left + right], pair)

        self.automaton = ahocorasick.Automaton()
        for text, i in self.ids.items():
            self.automaton.add_word(text, i)
        self.automaton.make_automaton()
        self.shorter: dict[int, int] = {}
        for text, i in self.ids.items():
            for end in range(len(text) - 1, 0, -1):
                if (prefix := self.ids.get(text[:end])) is not None:
                    self.shorter[i] = prefix
                    break

        self.pairs: dict[int, bool] = {}
        self.words = WordCache(lambda word: self.packed(self.encode_word(word.encode().decode("latin-1"))), cached_words)
        self.usual, self.rare, self.newer = split_pattern(), None, newer_letters()
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging by rank keeps the boundary between two neighbouring tokens."""
        key = left << 32 | right
        known = self.pairs.get(key)
        if known is None:
            if len(self.pairs) >= 300_000:
                self.pairs.clear()
            known = self.pairs[key] = self._boundary_stays(left, right)
        return known

    def _boundary_stays(self, a: int, b: int) -> bool:
        # Undo the merges of both sides, latest first.  If the parts then next to the boundary
        # form a token that ranks before the merge just undone, they would have merged across it.
        before = len(self.length)
        while True:
            across = self.joined.get((a, b))
            if across is not None and across < before:
                return False
            latest = a if a > b else b
            if latest not in self.halves:
                return True
            if a > b:
                before, a = a, self.halves[a][1]
            else:
                # Of equal merges the left one comes first, so it also wins against this one.
                before, b = b + 1, self.halves[b][0]

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word, given as one character per byte."""
        matches, lengths, pairs, whole = self.automaton.iter_long, self.length, self.pairs, len(word)
        short = whole <= 2 * self.longest
        ids: list[int] = []
        closed = bytearray(whole + 1)  # positions from which the rest can't be encoded
        at = 0
        token = next(matches(word[:self.longest]))[1]
        while True:
            end = at + lengths[token]
            if not closed[end] and (not ids or pairs.get(ids[-1] << 32 | token) or self.compatible(ids[-1], token)):
                ids.append(token)
                at = end
                if at == whole:
                    return ids
                # Searching from a position on reads to the end of a word, so long words are cut first.
                token = next(matches(word, at) if short else matches(word[at:at + self.longest]))[1]
            elif token in self.shorter:
                token = self.shorter[token]
            else:
                closed[at] = 1
                token = ids.pop()
                at -= lengths[token]

    @staticmethod
    def packed(ids: list[int]) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        found = array("I", ids)
        if sys.byteorder == "big":
            found.byteswap()
        return found.tobytes()

    def split(self, text: str) -> list[str]:
        """The words of a text, each of which is encoded on its own."""
        if COMMON.fullmatch(text):
            return COMMON_SPLIT.findall(text)
        if self.newer.isdisjoint(text):
            return self.usual.findall(text)
        self.rare = self.rare or split_pattern("".join(self.newer))
        return self.rare.findall(text)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if not self.specials or not self.specials.search(text):
            return b"".join(map(self.words.__getitem__, self.split(text)))
        return b"".join(self.packed([self.special[part]]) if part in self.special
                        else b"".join(map(self.words.__getitem__, self.split(part)))
                        for part in self.specials.split(text))


def encode_documents(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``doc_id`` (the key) and ``ids`` (binary, little-endian unsigned 32-bit).

    A null or empty text has no ids.  Repeated rows give repeated results, a
    null key stays null, and other columns of the input are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"spec": Path(path).read_text(encoding="utf-8")})
    key = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = worker_cached(shared.value, "bpe", lambda s: BacktrackingBpe(json.loads(s["spec"])))
        for batch in batches:
            schema = pa.schema([pa.field("doc_id", batch.schema.field(0).type), pa.field("ids", pa.binary())])
            yield from record_batches(((i, bpe.encode(t or "")) for i, t in column_rows(iter([batch]))), schema)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(encode, f"doc_id {key}, ids binary")


def decode_documents(encoded: DataFrame, path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The inverse of :func:`encode_documents`: ``doc_id``, the ``ids`` read and their ``text``.

    Null ids give an empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast({"spec": Path(path).read_text(encoding="utf-8")})
    key = encoded.schema[id_col].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = worker_cached(shared.value, "table", lambda s: TokenTable(json.loads(s["spec"])))
        for batch in batches:
            schema = pa.schema([pa.field("doc_id", batch.schema.field(0).type), pa.field("ids", pa.binary()),
                                pa.field("text", pa.string())])
            yield from record_batches(((i, x, bpe.decode(x or b"")) for i, x in column_rows(iter([batch]))), schema)

    return encoded.select(F.col(id_col), F.col(ids_col)).mapInArrow(decode, f"doc_id {key}, ids binary, text string")


def token_digests(docs: DataFrame, path: str) -> DataFrame:
    """Number and digest of every document's ids, and digest of the text decoded from them.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``.
    """
    decoded = decode_documents(encode_documents(docs, path), path)
    return decoded.select("doc_id", F.expr("length(ids) div 4").cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
