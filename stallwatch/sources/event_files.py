"""Read exported event files: XML with one ``<event>`` element per event.

Each server's exporter writes files into a folder named after the server.  A
file is cut where an event element begins, so a record that was damaged or cut
off never costs the one after it.  Files are read whole, as servers start a new
one at a size of some 20 MB; many are read at a time.

Text such as ``<event `` within a CDATA section would be taken for a new record;
exporters escape it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stallwatch.operators.parsing import parse_records

# The name attribute of an event element, which may be cut off after it.
_EVENT_NAME = r"""^<event(?:\s[^>]*?)?\sname\s*=\s*["']([^"'<]*)["']"""
# Server and file in a path whose folders are named after servers.
SERVER_FOLDERS = r"([^/]+)/([^/]+)$"


def _decoded(path: Column) -> Column:
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def read_event_records(spark: SparkSession, path: str, glob: str = "*.xml", names: str = SERVER_FOLDERS) -> DataFrame:
    """Every event record in the files under ``path`` whose names match ``glob``, unparsed.

    Columns: ``server_name``, ``file_name`` (server and file), ``file_offset`` (the
    record's place in its file), ``event_name`` and ``event_data``.  ``names`` is a
    pattern with two groups that finds server and file in a path.
    """
    files = (spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true").text(path, wholetext=True)
             .select(_decoded(F.col("_metadata.file_path")).alias("path"), "value"))
    server = F.regexp_extract("path", names, 1)
    parts = files.select(server.alias("server_name"), F.concat(server, F.lit("/"), F.regexp_extract("path", names, 2)).alias("file_name"),
                         F.posexplode(F.split("value", r"(?=<event[\s/>])")).alias("at", "part"))
    events = parts.filter(F.col("part").rlike(r"^<event[\s/>]"))
    data = F.regexp_replace("part", r"\s*+(?:</events\s*>\s*)?$", "")
    return events.select("server_name", "file_name", F.col("at").cast("bigint").alias("file_offset"),
                         F.nullif(F.regexp_extract("part", _EVENT_NAME, 1), F.lit("")).alias("event_name"), data.alias("event_data"))


def read_event_files(spark: SparkSession, path: str, glob: str = "*.xml", names: str = SERVER_FOLDERS) -> DataFrame:
    """Typed rows, with ``reject_reason``, of every record that :func:`read_event_records` finds."""
    return parse_records(read_event_records(spark, path, glob, names))
