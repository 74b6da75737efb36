"""Event records: deduplication, XML parsing and quarantine of bad records.

A record is identified by ``(file_name, file_offset)``; a repeated delivery is an
identical row.  Records in the plain form that servers write are taken apart by one
pattern, which is much cheaper than an XML parser; all others go through
``from_xml`` with a declared schema, with the same result.  The first entry of
each name wins and a missing one is NULL.  Parsing is
a narrow (per-row) step, so deduplication is done after projection to the typed
columns, which shuffles far fewer bytes than the raw XML.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from stallwatch.schemas import PAYLOAD_DDL

RECORD_KEY = ["file_name", "file_offset"]

# Numeric payload fields: (column, entry kind, entry name, Spark type).
NUMERIC_FIELDS = [
    ("cpu_time", "data", "cpu_time", "bigint"),
    ("duration", "data", "duration", "bigint"),
    ("physical_reads", "data", "physical_reads", "bigint"),
    ("logical_reads", "data", "logical_reads", "bigint"),
    ("writes", "data", "writes", "bigint"),
    ("row_count", "data", "row_count", "bigint"),
    ("result_code", "data", "result", "int"),
    ("transaction_id", "action", "transaction_id", "bigint"),
    ("session_id", "action", "session_id", "int"),
]
# Text payload fields: (column, entry kind, entry name, struct field).
TEXT_FIELDS = [
    ("result", "data", "result", "text"),
    ("username", "action", "username", "value"),
    ("database_name", "action", "database_name", "value"),
    ("client_hostname", "action", "client_hostname", "value"),
    ("object_name", "data", "object_name", "value"),
    ("statement", "data", "statement", "value"),
    ("batch_text", "data", "batch_text", "value"),
]

PARSED_COLUMNS = [
    "server_name", "file_name", "file_offset", "event_name", "event_utc",
    "cpu_time", "duration", "physical_reads", "logical_reads", "writes", "row_count",
    "result_code", "result", "username", "transaction_id", "session_id",
    "database_name", "client_hostname", "object_name", "statement", "batch_text",
]

_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    # Statement text keeps its surrounding spaces and line breaks.
    "ignoreSurroundingSpaces": "false",
}
# ISO-8601 UTC time: date, 'T', time, optional fraction, 'Z' or a zero offset.
_ISO_UTC = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.(\d+))?(Z|[+-]00:?00)$"
# Integers, each with at most one line break after it, between commas.
_INTEGERS = r"\A(?:[+-]?[0-9]++\R?+(?:,[+-]?[0-9]++\R?+)*+)?+\z"


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per ``(file_name, file_offset)`` with the number of deliveries.

    Copies are identical rows, so grouping by the whole row equals grouping by
    the key and stays a hash aggregate.  Partial aggregation runs before the
    shuffle; a record has only a few copies, so no key is hot.
    """
    return (records.groupBy("server_name", "file_name", "file_offset", "event_name", "event_data")
            .agg(F.count(F.lit(1)).alias("n_deliveries"))
            .select("server_name", "file_name", "file_offset", "event_name",
                    "event_data", "n_deliveries"))


# Text or a second element after the root element; the parser itself stops at the root's end.
_AFTER_ROOT = r"</event\s*+>\s*+(?:[^\s<]|<(?![!?]))"
# In comments, which may follow the root, and in CDATA sections markup is mere text.
_LITERAL_PARTS = r"(?s)<!--.*?-->|<!\[CDATA\[.*?(\]\])>"


def _payload(event_data: Column) -> Column:
    # XML parsers normalise a raw CR (and CR LF) to LF; a character reference
    # survives, so statement text keeps its line breaks exactly.
    return F.from_xml(F.replace(event_data, F.lit("\r"), F.lit("&#13;")), PAYLOAD_DDL, _XML_OPTIONS)


# Text without the control characters that XML forbids.  Listed one by one they match several times faster than as ranges.
_TEXT = "[^<" + "".join(rf"\x{i:02X}" for i in range(32) if chr(i) not in "\t\n\r") + "]"
_PACKAGE = r'(?: package="\w++")?+'
# The start of an event element in the form that servers write, or the next entry in it.  \G and the last
# condition let nothing stand between them, so a record of which only the end tag is left is well-formed.
_PLAIN_PART = (rf'\G(?:\A<event name="\w++"{_PACKAGE} timestamp="([\w:.+-]++)">'
               rf'|<(data|action) name="(\w++)"{_PACKAGE}>(?:<type name="\w++"{_PACKAGE}/>)?+'
               rf'<value>({_TEXT}*+)</value>(?:<text>({_TEXT}++)</text>)?+</\2>)(?=<)')
# Neither character can occur in a plain record; XML has no way to write NUL.
_SEPARATOR, _KEY_MARK = "\x01", "\x00"
_FLAT_PART = _SEPARATOR.join(["$1", f"{_KEY_MARK}$2 $3", "$4", "$5"])
_OTHER_REFERENCE = "&(?!(?:lt|gt|amp|quot|apos);)"
_REFERENCES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&amp;": "&"}


def _is_plain(event_data: Column, flat: Column) -> Column:
    """Whether :data:`_PLAIN_PART` covered the record and its text needs no XML parser."""
    return (event_data.startswith("<event ") & flat.rlike(r"\A[^<]*+</event>\z")
            & ~flat.contains("]]>") & ~flat.contains("\uFFFE") & ~flat.contains("\uFFFF")
            & ~(flat.contains("&") & flat.rlike(_OTHER_REFERENCE)))


def _plain_entries(flat: Column) -> Column:
    text = F.substring_index(flat, "<", 1)
    decoded = text
    for reference, char in _REFERENCES.items():
        decoded = F.replace(decoded, F.lit(reference), F.lit(char))
    return F.split(F.when(text.contains("&"), decoded).otherwise(text), _SEPARATOR)


def _payload_entries(p: Column) -> Column:
    """The entries of a parsed payload ``p`` in the layout of :func:`_plain_entries`."""
    def listed(kind: str, text) -> Column:
        rows = F.transform(p[kind], lambda e: F.array(F.concat(F.lit(f"{_KEY_MARK}{kind} "), e["_name"]), e["value"], text(e)))
        return F.coalesce(F.flatten(rows), F.array().cast("array<string>"))

    # In plain records an empty text stands for none.
    return F.concat(F.array(p["_timestamp"]),
                    listed("data", lambda e: F.when(e["text"] == "", F.lit(_KEY_MARK)).otherwise(e["text"])),
                    listed("action", lambda e: F.lit(None).cast("string")))


def _first_entry(entries: Column, kind: str, name: str, field: str = "value") -> Column:
    # Positions count from 1 and get() from 0, so a key's position is the index of its value.
    at = F.nullif(F.array_position(entries, F.lit(f"{_KEY_MARK}{kind} {name}")), F.lit(0).cast("bigint")).cast("int")
    if field == "value":
        return F.get(entries, at)
    return F.replace(F.nullif(F.get(entries, at + 1), F.lit("")), F.lit(_KEY_MARK), F.lit(""))


def _event_utc(ts: Column) -> Column:
    """Timestamp attribute as UTC wall-clock time; digits beyond microseconds cut."""
    def part(start: int, length: int = 2) -> Column:
        return F.substring(ts, start, length)

    frac = F.rpad(F.substring(F.regexp_extract(ts, _ISO_UTC, 8), 1, 6), 6, "0")
    secs = F.concat(part(18), F.lit("."), frac).cast("decimal(8,6)")
    made = F.try_make_timestamp_ntz(part(1, 4).cast("int"), part(6).cast("int"), part(9).cast("int"),
                                    part(12).cast("int"), part(15).cast("int"), secs)
    return F.when(ts.rlike(_ISO_UTC), made)


def parse_records(records: DataFrame, keep_payload: bool = False, carry: tuple = (), actions: tuple = ()) -> DataFrame:
    """Parse every record (no deduplication) into typed columns plus ``reject_reason``.

    ``reject_reason`` is NULL for a good record, else the first that applies of
    'malformed' (not well-formed XML), 'no_timestamp' (no valid ISO-8601 UTC
    timestamp attribute) and 'bad_number' (a numeric field that is not an
    integer in range).  With ``keep_payload`` the raw ``event_data`` is kept;
    columns named in ``carry`` are passed through unchanged, and ``actions`` names
    further action entries to return as text.
    """
    extra = (["event_data"] if keep_payload else []) + list(carry)
    base = ["server_name", "file_name", "file_offset", "event_name", *extra]
    # Generators keep one evaluation per row: a later filter on a parsed field
    # cannot be pushed below them and run the parser again.
    data = F.col("event_data")
    kept = base if keep_payload else [*base, "event_data"]
    flat = records.select(*kept, _once(F.regexp_replace(data, _PLAIN_PART, _FLAT_PART).alias("flat")))
    plain = flat.select(*kept, _once(F.when(_is_plain(data, F.col("flat")), _plain_entries(F.col("flat"))).alias("plain")))
    markup = F.when(data.contains("<!"), F.regexp_replace(data, _LITERAL_PARTS, "$1")).otherwise(data)
    p, is_plain = F.col("p"), F.col("plain").isNotNull()
    parsed = plain.select(*base, "plain", _once(F.when(~is_plain & ~markup.rlike(_AFTER_ROOT), _payload(data)).alias("p")))
    bad = ~is_plain & (p.isNull() | p["_corrupt_record"].isNotNull())
    entries = parsed.select(*base, _once(F.when(is_plain, F.col("plain")).otherwise(_payload_entries(p)).alias("entries"), bad.alias("bad_xml")))
    return typed_fields(entries, base, extra, actions)


def _once(*columns: Column) -> Column:
    return F.inline(F.array(F.struct(*columns)))


def typed_fields(parsed: DataFrame, base: list[str], extra: list[str] = (), actions: tuple = ()) -> DataFrame:
    """Typed columns and ``reject_reason`` from ``bad_xml`` and ``entries``: the timestamp, then each entry's key, value and text."""
    e = F.col("entries")
    raw = [F.col("bad_xml"), F.get(e, F.lit(0)).alias("ts_text")]
    raw += [_first_entry(e, kind, name).alias(col) for col, kind, name, _ in NUMERIC_FIELDS]
    raw += [_first_entry(e, kind, name, field).alias(col) for col, kind, name, field in TEXT_FIELDS]
    raw += [_first_entry(e, "action", name).alias(name) for name in actions]
    fields = parsed.select(*base, _once(*raw))
    numbers = {col: F.col(col).try_cast(t) for col, _, _, t in NUMERIC_FIELDS}
    # One match tests all values; a value that holds the separator is no number and fails the cast.
    integers = F.concat_ws(",", *numbers).rlike(_INTEGERS)
    texts = [col for col, _, _, _ in TEXT_FIELDS]
    typed = fields.select(*base, "bad_xml", *texts, *actions, _once(
        _event_utc(F.col("ts_text")).alias("event_utc"), integers.alias("integers"),
        F.array_size(F.array_compact(F.array(*numbers))).alias("given"), *[v.alias(col) for col, v in numbers.items()]))
    cast = sum((F.col(col).isNotNull().cast("int") for col in numbers), F.lit(0))
    reason = (F.when(F.col("bad_xml"), F.lit("malformed"))
              .when(F.col("event_utc").isNull(), F.lit("no_timestamp"))
              .when(~F.col("integers") | (F.col("given") != cast), F.lit("bad_number")))
    return typed.select("server_name", "file_name", "file_offset", "event_name", "event_utc", *numbers, *texts,
                        reason.alias("reject_reason"), *extra, *actions)


def distinct_records(df: DataFrame) -> DataFrame:
    """Keep one row per record key.

    Copies of a record are identical rows.  Only the key is compared, so columns
    that a report doesn't use, such as long statement texts, are never shuffled.
    """
    return df.dropDuplicates(["file_name", "file_offset"])


def parse_events(records: DataFrame) -> DataFrame:
    """Typed row for every distinct, well-formed record (no kind or code filter)."""
    parsed = parse_records(records)
    return distinct_records(parsed.filter(F.col("reject_reason").isNull())).select(*PARSED_COLUMNS)


def quarantine_bad_records(records: DataFrame) -> DataFrame:
    """Distinct records that cannot be parsed, with the reason and the raw payload.

    Together with :func:`parse_events` every distinct record lands in exactly
    one of the two outputs.  Bad records are few, so their shuffle is small.
    """
    bad = parse_records(records, keep_payload=True).filter(F.col("reject_reason").isNotNull())
    return distinct_records(
        bad.select("server_name", "file_name", "file_offset", "event_name",
                   F.col("reject_reason").alias("reason"), "event_data"))
