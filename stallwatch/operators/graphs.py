"""Objects that time out together inside the same transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stallwatch.functions.keys import display_name, name_key
from stallwatch.operators.components import hub_components
from stallwatch.session import checkpoint_root


def co_timeout_components(events: DataFrame) -> DataFrame:
    """Per server, connected groups of object keys linked by shared transactions.

    Objects and transactions form a bipartite graph (object - transaction it
    timed out in); components are found on that
    graph, so a transaction touching many objects is one aggregation, never a
    list of object pairs.  Only objects in a component of two or more keys
    (those with at least one edge) are returned, with the component's
    smallest displayed name and its number of keys.
    """
    e = (events.filter(F.col("object_name").isNotNull() & F.col("transaction_id").isNotNull()
                       & (F.col("transaction_id") != 0))
         .withColumn("_okey", name_key("object_name")))
    checkpoint_root(events.sparkSession)
    names = (events.filter(F.col("object_name").isNotNull())
             .groupBy("server_name", name_key("object_name").alias("_okey"))
             .agg(display_name("object_name").alias("object_name"))
             .checkpoint(eager=True))
    links = (e.select("server_name", "_okey", "transaction_id").distinct()
             .join(names, ["server_name", "_okey"]))
    comps = hub_components(links, ["server_name", "_okey"], ["server_name", "transaction_id"], "object_name")
    sizes = comps.groupBy("server_name", "component").agg(F.count(F.lit(1)).alias("size"))
    return (comps.join(sizes, ["server_name", "component"]).filter(F.col("size") >= 2)
            .join(names, ["server_name", "_okey"])
            .select("server_name", "object_name", "component", "size"))
