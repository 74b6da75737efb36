"""Exception-rule patterns translated to Java regular expressions, in the JVM.

Rule text is a LIKE-style pattern searched anywhere in a statement:

* ``%`` any run of characters, line breaks included; ``_`` exactly one character;
* ``[abc]``, ``[a-c]`` one character of the class, ``[^..]`` one outside it;
* every other character is literal, backslash included; letters ignore case;
* an empty pattern matches any non-NULL text;
* a pattern holding a ``[`` without a later ``]`` matches nothing.

Spark's ``LIKE`` has no bracket classes and treats backslash as an escape, so
each rule is rewritten into a regular expression with column functions: split
into tokens (a bracket class or one character), map each token, join.  The
rules table is tiny, but the rewrite still runs as a Spark projection.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A bracket class up to the first closing bracket, or any single character.
_TOKEN = r"(?s)\[[^\]]*\]|."
# A range or a single character of a class.
_CLASS_PART = r"(?s).-.|."
# Regex that never matches, for unclosed and empty classes.
_NEVER = "(?!)"
# ASCII punctuation: the only characters that can be regex syntax outside a class.
_ASCII_PUNCT = r"([!-/:-@\[-`{-~])"
# Flags: ignore case (Unicode aware) and let '.' cross line breaks.
_FLAGS = "(?isu)"


def _class_token(tok: Column) -> Column:
    inner = F.substring(tok, F.lit(2), F.length(tok) - 2)
    negated = inner.startswith("^")
    body = F.when(negated, F.substring(inner, F.lit(2), F.length(inner))).otherwise(inner)
    # A range that runs backwards, such as z-a, holds no character.
    parts = F.filter(F.regexp_extract_all(body, F.lit(_CLASS_PART), 0),
                     lambda p: (F.length(p) < 3) | (F.ascii(p) <= F.ascii(F.substring(p, 3, 1))))
    escaped = F.regexp_replace(F.array_join(parts, ""), r"([\\\[&])", r"\\$1")
    return (F.when((escaped == "") & negated & (body != ""), F.lit("."))
            .when(escaped == "", F.lit(_NEVER))
            .otherwise(F.concat(F.lit("["), F.when(negated, F.lit("^")).otherwise(F.lit("")),
                                escaped, F.lit("]"))))


def _map_token(tok: Column) -> Column:
    return (F.when(tok == "%", F.lit(".*"))
            .when(tok == "_", F.lit("."))
            .when(tok == "[", F.lit(_NEVER))
            .when(tok.startswith("[") & (F.length(tok) > 1), _class_token(tok))
            .otherwise(F.regexp_replace(tok, _ASCII_PUNCT, r"\\$1")))


def like_pattern_regex(pattern: str | Column) -> Column:
    """Java regex equivalent of a rule pattern (see module doc); NULL stays NULL."""
    p = F.col(pattern) if isinstance(pattern, str) else pattern
    tokens = F.regexp_extract_all(p, F.lit(_TOKEN), 0)
    return F.concat(F.lit(_FLAGS), F.array_join(F.transform(tokens, _map_token), ""))


def has_unclosed_bracket(pattern: str | Column) -> Column:
    """True when some ``[`` has no later ``]``: the last ``[`` comes after the last ``]``."""
    p = F.col(pattern) if isinstance(pattern, str) else pattern
    return (F.instr(p, "[") > 0) & (_last_index(p, "[") > _last_index(p, "]"))


def _last_index(p: Column, ch: str) -> Column:
    # 1-based position of the last occurrence, 0 when absent.
    pos_rev = F.instr(F.reverse(p), ch)
    return F.when(pos_rev == 0, F.lit(0)).otherwise(F.length(p) - pos_rev + 1)
