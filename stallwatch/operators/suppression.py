"""Known-exception rules: suppression of matching timeouts and rule audits.

A rule matches a timeout when its user and database equal the timeout's
(ignoring case and trailing spaces) and its pattern occurs in the statement.
Equality on the two name keys makes the match an equi-join, so the small
rules table is broadcast and each timeout only tests the rules of its own user
and database; the pattern test is the join's residual condition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stallwatch.functions.keys import name_key
from stallwatch.functions.patterns import has_unclosed_bracket, like_pattern_regex
from stallwatch.operators.common import broadcast_if_small


def prepare_rules(rules: DataFrame) -> DataFrame:
    """Rules with join keys and the translated regular expression."""
    return rules.select(
        F.col("id").alias("rule_id"),
        name_key("username").alias("_rule_user"),
        name_key("database_name").alias("_rule_db"),
        like_pattern_regex("sql_text").alias("_rule_regex"))


def _with_keys(events: DataFrame) -> DataFrame:
    return (events.withColumn("_ev_user", name_key("username"))
            .withColumn("_ev_db", name_key("database_name")))


def _match_condition(ev: DataFrame, rl: DataFrame):
    return ((ev["_ev_user"] == rl["_rule_user"]) & (ev["_ev_db"] == rl["_rule_db"])
            & F.regexp_like(ev["sql_text"], rl["_rule_regex"]))


def suppress_exceptions(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Drop events that match at least one rule; kept rows are returned unchanged.

    A left anti join never duplicates rows, drops a row once however many rules
    match, and keeps rows whose statement, user or database is NULL (no
    equality or pattern test is true for NULL).  Idempotent.
    """
    ev = _with_keys(events)
    rl = broadcast_if_small(prepare_rules(rules))
    return ev.join(rl, _match_condition(ev, rl), "left_anti").drop("_ev_user", "_ev_db")


def hidden_only_by(events: DataFrame, rules: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Events that a rule in ``withdrawn`` (its ``id``) matches and no other rule does, unchanged."""
    ev = _with_keys(events)
    gone = broadcast_if_small(prepare_rules(rules.join(withdrawn, "id", "left_semi")))
    hidden = ev.join(gone, _match_condition(ev, gone), "left_semi").select(*events.columns)
    return suppress_exceptions(hidden, rules.join(withdrawn, "id", "left_anti"))


def rule_matches(events: DataFrame, rules: DataFrame, keep: list[str]) -> DataFrame:
    """One row per (event, matching rule) with the event columns in ``keep``."""
    ev = _with_keys(events.select(*keep, "username", "database_name", "sql_text"))
    rl = broadcast_if_small(prepare_rules(rules))
    return ev.join(rl, _match_condition(ev, rl), "inner").select(*keep, "rule_id")


def rule_hit_counts(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule: events it matches, events only it matches, and distinct servers hit."""
    m = rule_matches(events, rules, ["file_name", "file_offset", "server_name"])
    per_event = m.groupBy("file_name", "file_offset").agg(F.count(F.lit(1)).alias("_n_rules"))
    hits = (m.join(per_event, ["file_name", "file_offset"])
            .groupBy("rule_id")
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.count(F.when(F.col("_n_rules") == 1, 1)).alias("only_hits"),
                 F.count_distinct("server_name").alias("servers")))
    return (rules.join(hits, rules["id"] == hits["rule_id"], "left")
            .select("id", "sql_text", "username", "database_name",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("hits", "only_hits", "servers")]))


def history_rule_matches(history: DataFrame, rules: DataFrame) -> DataFrame:
    """Stored rows that today's rules would suppress, with all matching rule ids."""
    m = rule_matches(history, rules, ["id", "server_name"])
    return (m.groupBy("id", "server_name")
            .agg(F.sort_array(F.collect_list(F.col("rule_id").cast("int"))).alias("rule_ids")))


def invalid_rule_patterns(rules: DataFrame) -> DataFrame:
    """Rules with problems, as a sorted list of problem names.

    Problems: unclosed_bracket, empty, match_all (only '%'), edge_space
    (leading or trailing spaces in pattern, user or database) and duplicate
    (same pattern, user and database ignoring case and trailing spaces as
    another rule).
    """
    dup_key = [name_key("sql_text"), name_key("username"), name_key("database_name")]
    dups = (rules.groupBy(*[k.alias(f"_k{i}") for i, k in enumerate(dup_key)])
            .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1))
    r = rules.select("*", *[k.alias(f"_k{i}") for i, k in enumerate(dup_key)])
    r = r.join(dups, ["_k0", "_k1", "_k2"], "left")

    def edge(c):
        return F.col(c) != F.trim(F.col(c))

    problems = F.array(
        F.when(has_unclosed_bracket("sql_text"), F.lit("unclosed_bracket")),
        F.when(F.col("sql_text") == "", F.lit("empty")),
        F.when(F.col("sql_text").rlike("^%+$"), F.lit("match_all")),
        F.when(edge("sql_text") | edge("username") | edge("database_name"), F.lit("edge_space")),
        F.when(F.col("_n").isNotNull(), F.lit("duplicate")))
    out = r.select("id", "sql_text", F.array_sort(F.array_compact(problems)).alias("problems"))
    return out.filter(F.size("problems") > 0)
