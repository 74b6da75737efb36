"""Which tables timed-out statements read and write, dynamic SQL included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from stallwatch.functions.keys import name_key
from stallwatch.operators.common import aggregate_named

LITERAL = r"'([^']*+(?:''[^']*+)*+)(?:'|\z)"
BRACKETED = r"\[[^\]]*+(?:\]\][^\]]*+)*+\]|\x22[^\x22]*+\x22"
# Names in brackets or quotes stay; literals and comments go.
NOT_CODE = rf"(?s)({BRACKETED})|N?{LITERAL}|--[^\r\n]*+|/\*.*?(?:\*/|\z)"
DYNAMIC = rf"(?i)\b(?:sp_executesql\s+(?:@\w+\s*=\s*)?|exec(?:ute)?\s*\(\s*)N?{LITERAL}"
PART = rf"(?:{BRACKETED}|[\p{{L}}_][\p{{L}}\p{{N}}_@#$]*+)"
NAME = rf"({PART}(?:\s*+\.\s*+{PART})*+)"
TOP = r"(?:top\s*+\([^)]*+\)\s*+)?+"
NO_NAME = r"(?!(?:from|into|select|set|statistics|top|values|default|output|of|exec|execute)\b)"
NO_ALIAS = (r"(?!(?:where|with|on|set|join|inner|left|right|full|cross|outer|group|order|having|union|except|intersect|option|for|"
            r"values|select|exec|execute|output|using|when|go|if|begin|end|as|insert|update|delete|declare|pivot|unpivot)\b)")
WRITTEN = rf"(?i)\b(?:insert|into|update|delete|merge)\s++{TOP}(?:into\s++)?+{NO_NAME}{NAME}"
# A name with arguments after one of these words is a function.
READ = rf"(?i)\b(?:from|join|using|apply)\s++{NO_NAME}{NAME}(?!\s*+\()(?:\s++(?:as\s++)?+{NO_ALIAS}({PART}))?"
COMMON_TABLE = rf"(?i)(?:\bwith|\)\s*+,)\s*+({PART})\s*+(?:\([^)]*+\)\s*+)?+as\s*+\("


def sql_code(sql_text: Column) -> Column:
    """The statement without literals and comments, followed by the one that it runs as dynamic SQL, if any."""
    plain = lambda text: F.regexp_replace(text, NOT_CODE, "$1 ")
    inner = F.replace(F.regexp_extract(sql_text, DYNAMIC, 1), F.lit("''"), F.lit("'"))
    code = F.concat_ws("\n;", plain(sql_text), plain(inner))
    code = F.regexp_replace(code, rf"(?i)\bdelete\s+{TOP}from\b", "delete")
    return F.regexp_replace(code, r"\.\s*\.", ".dbo.")


def name_parts(name: Column) -> Column:
    """The parts of a dotted name without brackets or quotes."""
    parts = F.regexp_extract_all(name, F.lit(f"({PART})"), F.lit(1))
    return F.transform(parts, lambda p: F.replace(F.regexp_replace(p, r"^[\[\x22]|[\]\x22]$", ""), F.lit("]]"), F.lit("]")))


def tables_behind_timeouts(events: DataFrame) -> DataFrame:
    """Per server, database and table: the timed-out statements that read or write it, and what they cost.

    Tables are those named after FROM, JOIN, USING, APPLY, INTO, INSERT, UPDATE, DELETE
    and MERGE, also in a statement run by ``sp_executesql`` or ``EXEC ('...')``.  Aliases
    stand for their table; common table expressions, functions, variables and
    temporary tables are left out, as is what a procedure does inside.

    A name without a schema is taken as one of ``dbo``, and a name with a database
    counts for that database.  Names are compared in lower case without trailing
    spaces.  A statement counts once for each of its tables.
    """
    found = lambda pattern, group: F.regexp_extract_all("code", F.lit(pattern), F.lit(group))
    code = (events.filter(F.col("sql_text").isNotNull()).withColumn("code", sql_code(F.col("sql_text")))
            .withColumns({"written": found(WRITTEN, 1), "common": F.transform(found(COMMON_TABLE, 1), F.lower),
                          "read": F.arrays_zip(found(READ, 1).alias("name"), found(READ, 2).alias("alias"))}))
    meant = lambda name: F.coalesce(F.get(F.filter("read", lambda r: F.lower(r["alias"]) == F.lower(name)), 0)["name"], name)
    use = lambda name, writes: F.struct(name.alias("name"), F.lit(writes).alias("writes"))
    uses = F.concat(F.transform("written", lambda n: use(meant(n), True)), F.transform("read", lambda r: use(r["name"], False)))
    # DELETE A FROM T A names the table itself once more, as read; so does an update by alias.
    used = code.withColumn("use", F.explode(F.filter(uses, lambda u: ~F.array_contains("common", F.lower(u["name"])))))
    used = used.withColumn("parts", name_parts(F.col("use.name")))
    part = lambda i: F.element_at("parts", i)
    size = F.size("parts")
    table = F.when(size == 1, F.concat(F.lit("dbo."), part(1))).when(
        size > 3, F.array_join("parts", ".")).otherwise(F.concat_ws(".", F.try_element_at("parts", F.lit(-2)), part(-1)))
    used = used.withColumns({"table_name": table, "database_name": F.when(size == 3, part(1)).otherwise(F.col("database_name"))})
    used = used.withColumns({"_database": name_key("database_name"), "_table": name_key("table_name")})
    # One row per statement and table.
    keys = ["server_name", "_database", "_table"]
    each = used.groupBy("file_name", "file_offset", *keys, "duration", "logical_reads").agg(
        F.min("database_name").alias("database_name"), F.min("table_name").alias("table_name"),
        F.max(F.col("use.writes")).alias("writes"))
    return aggregate_named(each, keys, {"database_name": "database_name", "table_name": "table_name"}, [
        F.count("_table").alias("n_timeouts"), F.count_if("writes").alias("n_writing"), F.sum("duration").alias("sum_duration"),
        F.sum("logical_reads").alias("sum_logical_reads")],
        dict.fromkeys(["n_timeouts", "n_writing", "sum_duration", "sum_logical_reads"], "sum")).drop("_database", "_table")
