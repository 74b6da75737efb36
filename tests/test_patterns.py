"""Rule patterns: LIKE-style text with bracket classes, matched anywhere, case ignored."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stallwatch.functions.patterns import has_unclosed_bracket, like_pattern_regex

CASES = [
    ("a[0-9]", "xa3y", True), ("a[0-9]", "ab", False),
    ("C:\\XE", "path C:\\XE\\file", True), ("C:\\XE", "C:XE", False),
    ("a_b", "a\nb", True), ("a_b", "ab", False),
    ("a.b", "a.b", True), ("a.b", "axb", False),
    ("[dbo]", "o", True), ("[dbo]", "xyz", False),
    ("a[", "a[", False), ("a[", "anything", False),
    ("", "any text", True),
    ("%", "", True),
    ("USP_%@id=1", "exec usp_orders @id=1", True),
    ("usp_2 ", "exec usp_2 @x", True), ("usp_2 ", "exec usp_2@x", False),
    ("[^0-9]Summary", "xSummary", True), ("[^0-9]Summary", "1Summary", False),
    ("[[]t[3-5]]", "FROM [t4] WHERE", True), ("[[]t[3-5]]", "FROM [t6]", False),
    ("50%", "50% off", True), ("a%b", "a\r\n\tb", True),
    ("zamówienie", "UPDATE [dbo].[ZAMÓWIENIE]", True),
    ("(x)+", "call (x)+ now", True), ("(x)+", "xx", False),
    ("a&&b", "a&&b", True), ("[a&]", "&", True),
]


@pytest.mark.parametrize("pattern,text,expected", CASES)
def test_pattern_semantics(spark, pattern, text, expected):
    df = spark.createDataFrame([(pattern, text)], "p string, t string")
    got = df.select(F.regexp_like("t", like_pattern_regex("p")).alias("m")).first()["m"]
    assert got is expected


def test_null_text_never_matches(spark):
    df = spark.createDataFrame([("a", None)], "p string, t string")
    assert df.select(F.regexp_like("t", like_pattern_regex("p")).alias("m")).first()["m"] is None


@pytest.mark.parametrize("pattern,expected", [("a[", True), ("[a]", False), ("a]b[", True), ("[[]x]", False),
                                               ("", False)])
def test_unclosed_bracket(spark, pattern, expected):
    df = spark.createDataFrame([(pattern,)], "p string")
    assert df.select(has_unclosed_bracket("p").alias("u")).first()["u"] is expected
