"""Explicit schemas of the inputs, the stored history and the XML payload.

Reading with a declared schema avoids inference jobs and keeps types stable
when a file happens to lack a column.
"""

from pyspark.sql import types as T

# One captured event record as it lands: the XML payload plus where it came from.
XE_RECORDS = T.StructType([
    T.StructField("server_name", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("file_offset", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_data", T.StringType()),
])

EXPORT_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("server_name", T.StringType()),
    T.StructField("rollover_seq", T.IntegerType()),
    T.StructField("opened_utc", T.TimestampType()),
    T.StructField("closed_utc", T.TimestampType()),
    T.StructField("landed_utc", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("declared_events", T.IntegerType()),
    T.StructField("exporter_version", T.StringType()),
])

# History columns in stored order; event_date is the partition column.
HISTORY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("server_name", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("cpu_time", T.LongType()),
    T.StructField("duration", T.LongType()),
    T.StructField("physical_reads", T.LongType()),
    T.StructField("logical_reads", T.LongType()),
    T.StructField("writes", T.LongType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("result", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("transaction_id", T.LongType()),
    T.StructField("sql_text", T.StringType()),
    T.StructField("session_id", T.IntegerType()),
    T.StructField("database_name", T.StringType()),
    T.StructField("client_hostname", T.StringType()),
    T.StructField("query_type", T.StringType()),
    T.StructField("object_name", T.StringType()),
    T.StructField("event_utc", T.TimestampNTZType()),
    T.StructField("event_date", T.DateType()),
])
HISTORY_COLUMNS = [f.name for f in HISTORY.fields]

RULES = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("sql_text", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("database_name", T.StringType()),
])

SERVERS = T.StructType([
    T.StructField("server_name", T.StringType()),
    T.StructField("environment", T.StringType()),
    T.StructField("time_zone", T.StringType()),
    T.StructField("utc_offset_minutes", T.IntegerType()),
    T.StructField("mail_profile", T.StringType()),
    T.StructField("recipients", T.StringType()),
    T.StructField("xe_path", T.StringType()),
    T.StructField("threshold", T.IntegerType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("added_utc", T.TimestampType()),
])

REPORT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("server_name", T.StringType()),
    T.StructField("requested_utc", T.TimestampType()),
    T.StructField("only_report", T.BooleanType()),
    T.StructField("start_date", T.TimestampNTZType()),
    T.StructField("end_date", T.TimestampNTZType()),
    T.StructField("threshold", T.IntegerType()),
    T.StructField("recipients", T.StringType()),
])

TABLES = {
    "xe_records": XE_RECORDS,
    "export_files": EXPORT_FILES,
    "timeouts_history": HISTORY,
    "timeout_exceptions": RULES,
    "monitored_servers": SERVERS,
    "report_requests": REPORT_REQUESTS,
}

# The XML payload of one event: root attributes plus the named data and action
# entries.  Values are read as text and cast afterwards, so that a bad number is
# detected per field instead of failing the record.  A MapType would fail on a
# repeated entry name, so entries stay arrays of structs.
PAYLOAD_DDL = (
    "_name string, _timestamp string, "
    "data array<struct<_name:string, value:string, text:string>>, "
    "action array<struct<_name:string, value:string>>, "
    "_corrupt_record string"
)
