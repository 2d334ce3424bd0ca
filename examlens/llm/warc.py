"""Legacy ARC archives converted to WARC, and WARC archives read back.

An ARC file is a run of records: a header line of blank-separated fields, as
many bytes as its last field declares, and a line feed. Its first record names
the version, which decides the fields of the header lines.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlens.sources.scratch import materialize

#: Fields of a record's header line by ARC version.
ARC_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: ("url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
#: Field that keeps the full payload's size where a revisit record leaves the payload out.
PAYLOAD_LENGTH = "X-Payload-Length"
RECORD_END = "\r\n\r\n"


def unpacked(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def arc_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, header fields and content of each record but version blocks.

    Blank lines and lines that are no header are passed over; content cut off
    by the end of the file is returned as far as it goes. URLs may hold blanks:
    the other fields are split off from the right.
    """
    at, fields = 0, ARC_FIELDS[1]
    while at < len(data):
        end = data.find(b"\n", at)
        end = len(data) if end < 0 else end
        line = data[at:end].decode("utf-8", "replace").rstrip("\r")
        is_version = line.startswith("filedesc:")
        parts = line.rsplit(" ", 4 if is_version else len(fields) - 1)
        if len(parts) != (5 if is_version else len(fields)) or not parts[-1].isdecimal():
            at = end + 1
            continue
        content = data[end + 1 : end + 1 + int(parts[-1])]
        if is_version:
            fields = ARC_FIELDS.get(int(content[:1]) if content[:1].isdigit() else 1, ARC_FIELDS[1])
        else:
            yield at, dict(zip(fields, parts)), content
        at = end + 1 + int(parts[-1])


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """HTTP header (with the blank line that ends it) and payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    cut = content.find(b"\r\n\r\n")
    return (content, b"") if cut < 0 else (content[: cut + 4], content[cut + 4 :])


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_date(arc_date: str) -> str:
    """`YYYYMMDDhhmmss`, or the start of it, as an ISO 8601 time."""
    digits = (arc_date + "00000101000000"[len(arc_date) :])[:14] if arc_date.isdecimal() else "19700101000000"
    d = [digits[i : i + 2] for i in range(4, 14, 2)]
    return f"{digits[:4]}-{d[0]}-{d[1]}T{d[2]}:{d[3]}:{d[4]}Z"


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all ARC files (plain or gzip) below `path`, with the
    identifier, time and digest that their WARC records get.

    A task holds one file at a time, so files should stay below some hundred MB.
    """

    def records(batches):
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                base = name.rsplit("/", 1)[-1]
                rows = []
                for at, fields, body in arc_records(unpacked(content.as_py())):
                    header, payload = split_http(body)
                    key = f"{base} {at} {fields['url']} {fields['date']}"
                    rows.append({
                        "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, key)}", "target_uri": fields["url"],
                        "ip": fields["ip"], "date": warc_date(fields["date"]), "content_type": fields["content_type"],
                        "digest": payload_digest(payload), "http_header": header, "payload": payload,
                    })
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, ARC_SCHEMA)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, ARC_SCHEMA)

    return _archives(spark, path).mapInArrow(
        records, "record_id string, target_uri string, ip string, date string, content_type string, digest string, "
        "http_header binary, payload binary")


ARC_SCHEMA = pa.schema([*((n, pa.string()) for n in ("record_id", "target_uri", "ip", "date", "content_type", "digest")),
                        ("http_header", pa.binary()), ("payload", pa.binary())])


def _archives(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")


def repeated_payloads(records: DataFrame, preference: Column, min_bytes: int = 0) -> DataFrame:
    """Records whose payload (of at least `min_bytes`) another record holds
    too, each with the one it refers to: the greatest by `preference`.

    Works on identifiers and digests alone; of a payload that many records
    share only its greatest record is gathered.
    """
    known = materialize(
        records.where(F.octet_length("payload") >= min_bytes)
        .select("record_id", "digest", F.struct(preference.alias("preference"), "record_id", "target_uri", "date").alias("own")),
        "payload_digests",
    )
    best = known.groupBy("digest").agg(F.max("own").alias("best"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return known.join(best, "digest").where(F.col("record_id") != F.col("best.record_id")).select(
        "record_id", F.col("best.record_id").alias("refers_to"), F.col("best.target_uri").alias("refers_to_uri"),
        F.col("best.date").alias("refers_to_date"))


def _field(name: str, value: Column) -> Column:
    """A header line; left out where the value is NULL."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_warc(records: DataFrame, repeated: DataFrame, path: str) -> None:
    """Write one WARC record for each record of `read_arc`: a revisit where
    `repeated` names an earlier holder of its payload, else a response (or a
    resource, if it came without HTTP header).

    Records are delimited by Spark's text writer, whose line end is set to the
    two blank lines that end a WARC record.
    """
    joined = records.join(repeated, "record_id", "left")
    is_revisit = F.col("refers_to").isNotNull()
    has_http = F.octet_length("http_header") > 0
    block = F.concat("http_header", F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")))
    kind = F.when(is_revisit, "revisit").when(has_http, "response").otherwise("resource")
    profile = F.when(is_revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", kind),
        _field("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        _field("WARC-Date", F.col("date")),
        _field("WARC-Target-URI", F.regexp_replace("target_uri", "[\\r\\n]", "%0A")),
        _field("WARC-IP-Address", F.col("ip")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _field(PAYLOAD_LENGTH, F.octet_length("payload").cast("string")),
        _field("WARC-Profile", profile),
        _field("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
        _field("WARC-Refers-To-Target-URI", F.col("refers_to_uri")),
        _field("WARC-Refers-To-Date", F.col("refers_to_date")),
        _field("Content-Type", F.when(has_http, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        _field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    (
        joined.select(F.concat(header.cast("binary"), block).cast("string").alias("value"))
        .write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)
    )


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record."""
    at = data.find(b"WARC/")
    while 0 <= at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        stop = end + 4 + int(fields.get("content-length", 0))
        yield fields, data[end + 4 : stop]
        at = data.find(b"WARC/", stop)


WARC_SCHEMA = pa.schema([*((n, pa.string()) for n in ("record_type", "record_id", "target_uri", "date", "payload_digest",
                                                      "refers_to", "refers_to_uri")),
                         ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of all WARC files (plain or gzip) below `path`.

    `payload_bytes` and `payload_digest` are those of the full payload, also
    for revisits, whose `payload` is NULL. With `payloads=False` no payload is
    returned. A stored payload that its digest does not fit raises an error.
    """

    def records(batches):
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for fields, block in warc_records(unpacked(content.as_py())):
                    payload = split_http(block)[1]
                    revisit = fields.get("warc-type") == "revisit"
                    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or payload_digest(payload)
                    if not revisit and digest != payload_digest(payload):
                        raise ValueError(f"{fields.get('warc-record-id')}: the payload does not fit its digest")
                    size = int(fields.get(PAYLOAD_LENGTH.lower(), len(payload))) if revisit else len(payload)
                    rows.append({
                        "record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id", "").strip("<>"),
                        "target_uri": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
                        "payload_digest": digest, "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
                        "refers_to_uri": fields.get("warc-refers-to-target-uri"), "payload_bytes": size,
                        "payload": None if revisit or not payloads else payload,
                    })
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, WARC_SCHEMA)

    return _archives(spark, path).mapInArrow(
        records, "record_type string, record_id string, target_uri string, date string, payload_digest string, "
        "refers_to string, refers_to_uri string, payload_bytes long, payload binary")


def convert_arc(
    spark: SparkSession, arc_path: str, warc_path: str, preference: Column | None = None, min_bytes: int = 0
) -> None:
    """Convert all ARC files below `arc_path` to WARC files in `warc_path`.

    Of records with equal payloads of at least `min_bytes`, the greatest by
    `preference` (an expression over the records; by default the identifier)
    keeps its payload and the others become revisits of it.
    """
    records = read_arc(spark, arc_path)
    repeated = repeated_payloads(records, F.col("record_id") if preference is None else preference, min_bytes)
    write_warc(records, materialize(repeated, "repeated_payloads"), warc_path)
