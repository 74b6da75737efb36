"""Secrets in texts: known formats, and values in a credential's place that are hard to guess.

A value after a word such as ``password`` may be a placeholder or a real secret.
Its guess cost tells: the least number of guesses over all ways to cut it into
common words, dates, repeats, keyboard walks and characters tried one by one.
Dynamic programming over the value's positions finds it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stallwatch.llm.tasks import column_rows, record_batches

# Kinds in the order that spans with the same start are listed.
KINDS = ("assign", "access", "hex", "value")
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
# These match the same spans as runs of any length of which the short ones are dropped.
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_DIGITS = re.compile(r"[0-9a-f]{24,}")
# A word for a credential, then its value: after a sign, or after a verb if the value is quoted or has a digit.
CREDENTIAL = re.compile(
    r"""\b(?:pass(?:word|wd|phrase|code)|pwd|secret|token|(?:api|access|private|secret)[ _-]?key|credentials?)["']?\s{0,4}"""
    r"""(?:(?:[:=]|=>|->)\s{0,4}["'`]?|(?:is|was)\s{1,4}(?=["'`]|[^\s"'`]{0,200}\d)["'`]?)([^\s"'`<>]{6,})""",
    re.IGNORECASE | re.ASCII)
CREDENTIAL_HINT = re.compile(r"pass[wpc]|pwd|secret|token|key|credential", re.IGNORECASE | re.ASCII)
KEY_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|"
                  r"(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d")
LOOKALIKES = str.maketrans("@4310$5!7", "aaeiossit")
LONGEST_WORD, LONGEST_PERIOD = 24, 12


def key_neighbours() -> dict[str, set[str]]:
    """For each key those beside it, in a keyboard row or in the alphabet."""
    beside: dict[str, set[str]] = {}
    for row in KEY_ROWS:
        for a, b in zip(row, row[1:]):
            beside.setdefault(a, set()).add(b)
            beside.setdefault(b, set()).add(a)
    return beside


NEIGHBOURS = key_neighbours()


def character_cost(c: str) -> float:
    """Guesses for one character, as a power of ten: the size of its class."""
    return log10(10 if c.isdigit() else 26 if c.isalpha() else 33)


def spans_from(value: str, lower: str, plain: str, at: int, words: dict[str, int]) -> Iterator[tuple[int, float]]:
    """Ends and costs of the patterns that begin at a position of a value."""
    yield at + 1, character_cost(value[at])
    for end in range(at + 3, min(at + LONGEST_WORD, len(value)) + 1):
        rank, disguised = words.get(lower[at:end]), words.get(plain[at:end])
        if rank or disguised:
            # A word in capitals, or with signs for letters, costs one more guess for each way to write it.
            spelling = 0.0 if value[at:end] == lower[at:end] else log10(2) if value[at + 1:end].islower() else log10(4)
            yield end, min(log10(rank + 1) if rank else 99.0, log10(disguised + 1) + log10(4) if disguised else 99.0) + spelling
    if value[at].isdigit() and (date := DATE.match(value, at)):
        yield date.end(), log10(200 if date.end() - at == 4 else 200 * 365)
    end, turns = at + 1, 0
    while end < len(value) and lower[end] in NEIGHBOURS.get(lower[end - 1], ()):
        end += 1
        if end - at >= 3:
            turns += lower[end - 1] == lower[end - 3]
            yield end, log10(50) + log10(end - at) + turns * log10(2)
    for period in range(1, min(LONGEST_PERIOD, (len(value) - at) // 2) + 1):
        if value[at + period] != value[at]:
            continue
        end = at + period
        while end < len(value) and value[end] == value[end - period]:
            end += 1
        if end - at >= 2 * period and end - at >= 3:
            yield end, sum(map(character_cost, value[at:at + period])) + log10(end - at)


def guess_cost(value: str, words: dict[str, int]) -> float:
    """The least number of guesses that reach a value, as a power of ten.

    ``words`` maps common words to their rank.  Repeats and walks are taken as
    far as they go.
    """
    lower, plain = value.lower(), value.lower().translate(LOOKALIKES)
    if len(lower) != len(value):
        lower = plain = value
    least = [0.0] + [float("inf")] * len(value)
    for at in range(len(value)):
        for end, cost in spans_from(value, lower, plain, at, words):
            least[end] = min(least[end], least[at] + cost)
    return least[-1]


def secret_spans(text: str, words: dict[str, int], least_cost: float = 10.0) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all secrets in a text, in order; kinds as numbered in :data:`KINDS`."""
    found = [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)] if "AKIA" in text else []
    found += [(m.start(), 2, m.end()) for m in HEX_DIGITS.finditer(text)]
    if CREDENTIAL_HINT.search(text):
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
        for m in CREDENTIAL.finditer(text):
            value = m[1].rstrip(".,;:!?)]}")
            if len(value) >= 6 and guess_cost(value, words) >= least_cost:
                found.append((m.start(1), 3, m.start(1) + len(value)))
    return sorted(found)


def common_words(docs: DataFrame, most: int = 20_000, text_col: str = "text") -> dict[str, int]:
    """The ``most`` frequent words of all texts, with their ranks from 1.  Words have three ASCII letters or more."""
    words = docs.select(F.explode(F.split(F.lower(text_col), "[^a-z]+")).alias("word"))
    counts = words.filter(F.length("word").between(3, LONGEST_WORD)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), "word").limit(most).toArrow()
    return {word: rank for rank, word in enumerate(top.column("word").to_pylist(), 1)}


def find_secrets(docs: DataFrame, least_cost: float = 10.0, most_words: int = 20_000, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``secrets``: for each whole text an array of ``kind``, ``start`` and ``end``.

    Positions count characters from 0, the end excluded.  Kinds:

    - ``assign``: a value of six characters or more that is assigned to a credential's name;
    - ``access``: an access key id; ``hex``: 24 hexadecimal digits or more;
    - ``value``: a credential's value that takes ``10 ** least_cost`` guesses or more.

    Common words are the ``most_words`` most frequent ones of all texts.  Null
    and empty texts have no secrets.  Repeated rows are repeated in the result,
    a null id stays null, and other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common_words(docs, most_words, text_col))
    key = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            schema = pa.schema([("doc_id", batch.schema.field(0).type), ("secrets", pa.list_(span))])
            yield from record_batches(
                ((i, [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secret_spans(t or "", words, least_cost)])
                 for i, t in column_rows(iter([batch]))), schema)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        scan, f"doc_id {key}, secrets array<struct<kind: string, start: bigint, end: bigint>>")
