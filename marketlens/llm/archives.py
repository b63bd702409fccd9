"""Web archives in WARC format: writing captures, reading them back whole.

Long responses are cut into segments, each a record of its own: continuation records
name the record they belong to and their number. Reading groups them by that origin,
puts them in order, checks the total length and undoes the chunked transfer framing of
the HTTP body. Equal payloads are stored once; other captures of them are revisits.

Archives are written and read by Spark's own file sources, so they may lie on any
storage. Each is a bounded number of whole records, compressed with gzip.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import corpus_table, new_folder, prepare_workers, stored

#: Bytes of a record's block beyond which it continues in another record.
SEGMENT_BYTES = 32 << 10
#: Bytes of a chunk of an HTTP body.
CHUNK_BYTES = 8 << 10
#: Characters of an archive before compression, beyond which the next one begins.
ARCHIVE_CHARS = 8 << 20
_END = "\r\n\r\n"
_RECORD_SCHEMA = ("record_id string, type string, uri string, refers_to string, digest string, "
                  "origin string, segment int, total_length long, block binary")
_CAPTURE_SCHEMA = ("record_id string, type string, uri string, refers_to string, "
                   "payload_digest string, payload binary")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def cut(data: bytes, size: int) -> Iterator[bytes]:
    """``data`` in parts of at most ``size`` bytes that never split a character."""
    at = 0
    while at < len(data):
        end = min(at + size, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        yield data[at:end]
        at = end


def http_message(payload: bytes) -> bytes:
    """A response whose body is framed in chunks."""
    head = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Transfer-Encoding: chunked\r\n\r\n")
    return head + b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in cut(payload, CHUNK_BYTES)) \
        + b"0\r\n\r\n"


def http_payload(message: bytes) -> bytes:
    """The body of an HTTP response, its chunks joined."""
    head, _, body = message.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2:line + 2 + size])
        at = line + 2 + size + 2


def _record(fields: dict[str, str | int | None], block: bytes) -> str:
    lines = [f"{k}: {v}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]) + _END + block.decode()


def response_records(record_id: str, uri: str | None, date: str, payload: bytes) -> Iterator[str]:
    """A capture as one record, or as a first segment and its continuations."""
    message = http_message(payload)
    fields = {"WARC-Type": "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
              "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
              "Content-Type": "application/http; msgtype=response"}
    segments = list(cut(message, SEGMENT_BYTES))
    yield _record(fields | {"WARC-Segment-Number": 1 if len(segments) > 1 else None}, segments[0])
    for number, segment in enumerate(segments[1:], 2):
        yield _record({"WARC-Type": "continuation", "WARC-Date": date, "WARC-Target-URI": uri,
                       "WARC-Record-ID": f"<{record_id}:{number}>",
                       "WARC-Segment-Origin-ID": f"<{record_id}>", "WARC-Segment-Number": number,
                       "WARC-Segment-Total-Length": len(message) if number == len(segments) else None},
                      segment)


def write_archives(captures: DataFrame, folder: str, date: str, least_bytes: int = 0) -> None:
    """Write ``captures`` (``record_id``, ``uri``, ``rank`` and ``text``) as archives.

    Of captures with equal payloads of at least ``least_bytes`` bytes, that with the
    largest ``rank`` (unique, not null) is stored; the others become revisits of it. A null
    text is an empty payload.
    """
    prepare_workers(captures.sparkSession)
    payload = F.coalesce("text", F.lit(""))
    captures = captures.select("record_id", "uri", "rank", payload.alias("text"),
                               F.sha1(payload.cast("binary")).alias("key"))
    kept = captures.groupBy("key").agg(F.max_by("record_id", "rank").alias("original"))
    refers = F.when((F.octet_length("text") >= least_bytes) & (F.col("record_id") != F.col("original")),
                    F.col("original"))

    def run(batches):
        archive, size = [], 0
        for batch in batches:
            for record_id, uri, text, original in zip(batch["record_id"], batch["uri"],
                                                      batch["text"], batch["refers"]):
                # Header lines end at a line break, which no valid address contains.
                uri = "".join(uri.split()) if uri else None
                if original:
                    digest = payload_digest(text.encode())
                    records = [_record({
                        "WARC-Type": "revisit", "WARC-Record-ID": f"<{record_id}>",
                        "WARC-Date": date, "WARC-Target-URI": uri,
                        "WARC-Refers-To": f"<{original}>", "WARC-Payload-Digest": f"sha1:{digest}",
                        "WARC-Profile":
                            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}, b"")]
                else:
                    records = response_records(record_id, uri, date, text.encode())
                for record in records:
                    archive.append(record)
                    size += len(record)
                if size >= ARCHIVE_CHARS:
                    yield pd.DataFrame({"value": [_END.join(archive)]})
                    archive, size = [], 0
        if archive:
            yield pd.DataFrame({"value": [_END.join(archive)]})

    # One row is one archive; the line separator ends its last record.
    (captures.join(kept, "key").select("record_id", "uri", "text", refers.alias("refers"))
     .mapInPandas(run, "value string").write.option("maxRecordsPerFile", 1)
     .option("lineSep", _END).option("compression", "gzip").text(folder))


def parse_archive(data: bytes) -> Iterator[tuple]:
    """The records of an archive, one after the other."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = {}
        for line in data[at:end].decode().split("\r\n")[1:]:
            name, _, value = line.partition(":")
            fields[name.lower()] = value.strip()
        block = end + 4
        at = block + int(fields["content-length"]) + 4

        def name(field: str) -> str | None:
            return fields[field].strip("<>") if field in fields else None

        number = fields.get("warc-segment-number")
        total = fields.get("warc-segment-total-length")
        yield (name("warc-record-id"), fields["warc-type"], fields.get("warc-target-uri"),
               name("warc-refers-to"), fields.get("warc-payload-digest"),
               name("warc-segment-origin-id"), number and int(number), total and int(total),
               data[block:at - 4])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All captures of the archives in ``folder``, segments put together again.

    Returns ``record_id``, ``type``, ``uri``, ``refers_to``, ``payload_digest`` and
    ``payload``. A revisit has no payload, only the stated digest. A capture of which a
    segment is missing, or whose length differs from the stated total, has neither.
    """
    prepare_workers(spark)
    columns = [c.split()[0] for c in _RECORD_SCHEMA.split(", ")]

    def parse(batches):
        for batch in batches:
            for content in batch["content"]:
                frame = pd.DataFrame(list(parse_archive(gzip.decompress(content))), columns=columns)
                yield frame.astype({"segment": "Int32", "total_length": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    records = files.select("content").mapInPandas(parse, _RECORD_SCHEMA)
    part = F.struct("segment", "total_length", "block")
    head = F.struct("record_id", "type", "uri", "refers_to", "digest")
    # Only segmented captures are grouped; a group is one capture.
    whole = records.where("segment is null").select(head.alias("head"), F.array(part).alias("parts"))
    joined = (records.where("segment is not null").groupBy(F.coalesce("origin", "record_id"))
              .agg(F.min_by(head, "segment").alias("head"), F.collect_list(part).alias("parts"))
              .select("head", "parts"))

    def assemble(batches):
        for batch in batches:
            rows = []
            for head, parts in zip(batch["head"], batch["parts"]):
                digest, payload = head["digest"], None
                if head["type"] != "revisit":
                    blocks = {p["segment"]: p["block"] for p in parts}
                    message = b"".join(blocks[i] for i in sorted(blocks))
                    # A record that isn't segmented states no total.
                    total = len(message) if pd.isna(parts[0]["segment"]) else max(
                        (p["total_length"] for p in parts if not pd.isna(p["total_length"])),
                        default=None)
                    digest = None
                    if head["type"] == "response" and total == len(message):
                        payload = http_payload(message)
                        digest = payload_digest(payload)
                rows.append((head["record_id"], head["type"], head["uri"], head["refers_to"],
                             digest and digest.removeprefix("sha1:"), payload))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in _CAPTURE_SCHEMA.split(", ")])

    return whole.union(joined).mapInPandas(assemble, _CAPTURE_SCHEMA)


def _page_id(record: Column) -> Column:
    return F.substring_index(record, ":", -1).cast("long")


def archive_report(spark: SparkSession, root: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """All pages written as archives and read back: size, digest and kind of each record.

    Pages without an id are left out, since a record needs one.
    """
    folder = new_folder(spark, "archives")
    pages = corpus_table(spark, root, "pages").where("page_id is not null")
    write_archives(pages.select(F.concat(F.lit("urn:page:"), "page_id").alias("record_id"),
                                F.col("url").alias("uri"), F.col("page_id").alias("rank"),
                                F.col("html").alias("text")), folder, date)
    records = stored(read_archives(spark, folder).select(
        "record_id", F.octet_length("payload").cast("long").alias("payload_bytes"), "payload_digest",
        "type", "refers_to"), "captures")
    # A revisit's payload is that of the response it refers to.
    sizes = (records.where("type = 'response'").dropDuplicates(["record_id"])
             .select(F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("_bytes")))
    return records.join(sizes, "refers_to", "left").select(
        _page_id(F.col("record_id")).alias("page_id"),
        F.coalesce("payload_bytes", "_bytes").alias("payload_bytes"), "payload_digest",
        F.col("type").alias("record_type"), _page_id(F.col("refers_to")).alias("refers_to"))
