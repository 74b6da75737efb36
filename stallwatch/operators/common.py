"""Small shared helpers for joins and ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

# Largest dimension table (rows) the library will hint as a broadcast side.
BROADCAST_MAX_ROWS = 100_000
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint ``df`` as a broadcast side only after checking its row count.

    Meant for configuration tables (rules, server inventory).  The check reads
    at most ``max_rows + 1`` rows; above the bound the plain DataFrame is
    returned and Spark plans a shuffle join (adaptive execution may still
    broadcast it after measuring it at run time).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    Used where an expensive input (parsed XML) feeds several branches of one
    job; the stored copy also cuts lineage, so a lost executor recomputes from
    the checkpoint instead of from the raw records.  The shuffle files behind it
    are no longer needed then and are freed at once, so a loop that stores its
    state each round holds the shuffles of one round only.
    """
    from stallwatch.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    # Spark looks at this setting when a DataFrame is made, so only this one is affected.
    conf.set(FREE_SHUFFLES, "true")
    try:
        stored = df.select("*")
    finally:
        conf.set(FREE_SHUFFLES, before)
    return stored.checkpoint(eager=True)


def rank_within(df: DataFrame, partition_cols: list[str], order: list[Column],
                name: str = "pos") -> DataFrame:
    """Number rows from 1 within each partition in the given order."""
    w = Window.partitionBy(*partition_cols).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def top_n_within(df: DataFrame, partition_cols: list[str], order: list[Column], n: int,
                 name: str = "pos") -> DataFrame:
    """Keep the first ``n`` rows per partition, numbered from 1.

    The ``row_number() <= n`` filter lets Spark insert a partial group limit
    before the shuffle, so each task sends at most ``n`` rows per partition key
    and a hot key (one server with a third of all rows) is never gathered whole.
    """
    return rank_within(df, partition_cols, order, name).filter(F.col(name) <= n)


def global_row_number(df: DataFrame, order: list[Column], partition_cols: list[str] | tuple = (),
                      name: str = "rn") -> DataFrame:
    """Row number (from 1) in ``order`` within ``partition_cols``, without a one-task window.

    A window partitioned by a hot key (or by nothing) sorts all its rows in a
    single task.  Here the rows are range-partitioned and sorted across all
    tasks, each task numbers its own rows, and a small table of per-partition
    counts gives each (partition, key) its offset.  The sorted, numbered data
    is checkpointed to the shared checkpoint folder so the numbers stay stable
    if executors are lost and stages are recomputed.
    """
    from stallwatch.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    keys = list(partition_cols)
    key_cols = [F.col(k) for k in keys]
    ranged = df.repartitionByRange(*key_cols, *order).sortWithinPartitions(*key_cols, *order)
    tagged = (ranged.withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    skeys = [f"_s_{i}" for i in range(len(keys))]
    stats = tagged.groupBy(F.col("_pid").alias("_s_pid"), *[F.col(k).alias(s) for k, s in zip(keys, skeys)]) \
        .agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*skeys).orderBy("_s_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    joined = tagged.join(stats, [F.col("_pid") == F.col("_s_pid")]
                         + [F.col(k).eqNullSafe(F.col(s)) for k, s in zip(keys, skeys)])
    number = F.col("_before") + (F.col("_mid") - F.col("_first")) + 1
    return joined.select(*df.columns, number.cast("bigint").alias(name))


def nearest_rank_percentiles(df: DataFrame, keys: list[str], value: str,
                             percents: dict[str, int]) -> DataFrame:
    """Exact nearest-rank percentiles of ``value`` per key (NULL values ignored).

    The p-th percentile is the smallest value such that at least p% of the
    group's values are less or equal: the value at rank ceil(p * n / 100).
    Ranks come from :func:`global_row_number`, so a hot group is sorted by many
    tasks instead of being gathered into one.  Returns keys, ``n``, one column
    per entry of ``percents`` and ``max_value``.
    """
    vals = df.filter(F.col(value).isNotNull()).select(*keys, value)
    ranked = global_row_number(vals, [F.col(value).asc()], keys, "_rank")
    # Counts come from the numbered (already materialised) rows: the input is read once.
    counts = ranked.groupBy(*keys).agg(F.max("_rank").alias("n"), F.max(value).alias("max_value"))
    counts = counts.select(*[F.col(k).alias(f"_c_{k}") for k in keys], "n", "max_value")
    r = ranked.join(counts, [F.col(k).eqNullSafe(F.col(f"_c_{k}")) for k in keys])
    targets = {col: F.expr(f"(n * {p} + 99) div 100") for col, p in percents.items()}
    wanted = F.lit(False)
    for t in targets.values():
        wanted = wanted | (F.col("_rank") == t)
    picked = r.filter(wanted)
    aggs = [F.max(F.when(F.col("_rank") == t, F.col(value))).alias(col) for col, t in targets.items()]
    out = picked.groupBy(*keys).agg(
        F.first("n").alias("n"), F.first("max_value").alias("max_value"), *aggs)
    return out.select(*keys, "n", *percents.keys(), "max_value")


def scan_extreme(df: DataFrame, keys: list[str], order: list[str], value: Column, name: str,
                 kind: str = "max", following: bool = False) -> DataFrame:
    """For each row, the max (or min or sum) of ``value`` over the other rows of its key before it in ``order``.

    With ``following=True`` the rows after it are used instead.  The rows are
    range-partitioned on (keys, order) across all tasks; each task scans its
    own rows with a window over (task, key), and a small table of per-task
    extremes carries the result across task boundaries.  A key with a third of
    all rows is therefore scanned by many tasks, never by one.  ``order``
    must be a total order within a key.  NULL when no such row exists.
    """
    from stallwatch.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    agg = {"max": F.max, "min": F.min, "sum": F.sum}[kind]
    pick = {"max": F.greatest, "min": F.least, "sum": Column.__add__}[kind]
    sort = [F.col(c).desc() if following else F.col(c).asc() for c in order]
    key_cols = [F.col(k) for k in keys]
    ranged = (df.withColumn("_v", value).repartitionByRange(*key_cols, *sort)
              .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))
    local = Window.partitionBy("_pid", *keys).orderBy(*sort).rowsBetween(Window.unboundedPreceding, -1)
    scanned = ranged.withColumn("_local", agg("_v").over(local))
    skeys = [f"_s_{i}" for i in range(len(keys))]
    parts = ranged.groupBy(F.col("_pid").alias("_s_pid"), *[F.col(k).alias(s) for k, s in zip(keys, skeys)]) \
        .agg(agg("_v").alias("_part"))
    # Tasks hold consecutive ranges in scan order, so earlier tasks hold earlier rows.
    before = Window.partitionBy(*skeys).orderBy("_s_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_carry", agg("_part").over(before))
    joined = scanned.join(parts, [F.col("_pid") == F.col("_s_pid")]
                          + [F.col(k).eqNullSafe(F.col(s)) for k, s in zip(keys, skeys)])
    result = F.coalesce(pick(F.col("_local"), F.col("_carry")), F.col("_local"), F.col("_carry"))
    return joined.select(*df.columns, result.alias(name))


def aggregate_named(df: DataFrame, keys: list[str], names: dict[str, str], partial: list[Column],
                    merge: dict[str, str]) -> DataFrame:
    """Group by ``keys`` and show each name column's smallest spelling, without sorting all rows.

    ``names`` maps output column to source column.  The heavy pass groups by
    the keys and the original spellings with hash aggregation (``partial``,
    aliased aggregates); the light pass merges those few rows per group with
    ``merge`` (alias to 'sum', 'min' or 'max') and takes the smallest
    spelling, the only string aggregate, over the reduced rows.
    """
    spell = [F.col(src).alias(f"_sp_{out}") for out, src in names.items()]
    level1 = df.groupBy(*keys, *spell).agg(*partial)
    fns = {"sum": F.sum, "min": F.min, "max": F.max}
    return level1.groupBy(*keys).agg(
        *[F.min(f"_sp_{out}").alias(out) for out in names],
        *[fns[how](c).alias(c) for c, how in merge.items()])
