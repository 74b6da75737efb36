"""A copy of history that can be handed to others: no literals, user names or client machines."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, functions as F

from stallwatch.functions.keys import name_key
from stallwatch.operators.timeouts import BATCH_NAME_LENGTH
from stallwatch.schemas import HISTORY_COLUMNS

# Block size of SHA-256 in bytes.
BLOCK = 64
# A quoted string with doubled quotes inside; without an end it runs to the end of the text.
QUOTED = r"N?'[^']*+(?:''[^']*+)*+(?:'|\z)"
NUMBER = r"(?<![\p{L}0-9_@])[0-9]+"


def without_literals(sql_text: Column) -> Column:
    """A statement with ``?`` for its quoted strings, then for its numbers; otherwise unchanged.

    Digits that follow a letter, ``_`` or ``@`` are part of a name and stay.
    """
    return F.regexp_replace(F.regexp_replace(sql_text, QUOTED, "?"), NUMBER, "?")


def keyed_digest(secret: bytes, text: Column) -> Column:
    """HMAC-SHA256 of a text under a secret, in hex; NULL stays NULL.

    The secret shows in Spark's query plans, so keep those and event logs private.
    """
    key = (sha256(secret).digest() if len(secret) > BLOCK else secret).ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def mask_history(history: DataFrame, secret: bytes) -> DataFrame:
    """History with pseudonyms for users and hosts, and statements without their literals.

    The same secret gives the same pseudonyms; without it nobody can check a
    guessed name.  User names that are equal but for case and trailing spaces
    share one, hosts only if exactly equal.  The names of batches are made of their masked
    text, those of procedures stay.  Counts and sums per user or host don't
    change.
    """
    if not secret:
        raise ValueError("an empty secret would let anyone check guessed names")
    alias = lambda kind, name: F.concat(F.lit(f"{kind}-"), F.substring(keyed_digest(secret, F.concat(F.lit(f"{kind}:"), name)), 1, 32))
    masked = without_literals(F.col("sql_text"))
    named = F.when(F.col("query_type").eqNullSafe("rpc"), F.col("object_name")).otherwise(F.substring(masked, 1, BATCH_NAME_LENGTH))
    return history.withColumns({
        "object_name": named, "sql_text": masked, "username": alias("user", name_key("username")),
        "client_hostname": alias("host", F.col("client_hostname"))}).select(*HISTORY_COLUMNS)
