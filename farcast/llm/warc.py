"""WARC archives: writing pages, and reading archives back even where they are damaged.

Archives consist of records, each compressed on its own (a gzip member) or plain. The reader
checks every record it meets. Where one fails, it searches for the next place at which a
valid record starts, a gzip member or a version line, and goes on from there; the bytes in
between are reported as a gap. The same holds for what a gzip member of several records
unpacks to, as far as it can be unpacked.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farcast import tables
from farcast.workspace import new_run_dir

VERSION = b"WARC/1.1\r\n"
VERSION_LINE = re.compile(rb"WARC/[01]\.[0-9]+\r?\n")
GZIP_START = b"\x1f\x8b\x08"
STARTS = re.compile(re.escape(GZIP_START) + rb"|" + VERSION_LINE.pattern)
HEADER_END = re.compile(rb"\r?\n(?:(\r?\n)|" + VERSION_LINE.pattern + rb")")
FILE_MB = 16
READ_BYTES = 1 << 14
BATCH_BYTES = 16 << 20
RECORD_SCHEMA = (
    "file string, position long, size long, problem string, record_type string, record_id string, "
    "target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
)
COLUMNS = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]
TYPES = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
ARROW_SCHEMA = pa.schema([(n, TYPES[t]) for n, t in (part.split() for part in RECORD_SCHEMA.split(", "))])


def record(kind: str, record_id: str, uri: str, payload: bytes, digest: str, refers_to: str | None = None) -> bytes:
    """One record that holds an HTTP response, or for a revisit only the response's header."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if kind == "revisit" else http + payload
    fields = [
        ("WARC-Type", kind), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri)),
        ("WARC-Payload-Digest", f"sha256:{digest}"), ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"),
    ]
    if refers_to:
        fields += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    return VERSION + "".join(f"{k}: {v}\r\n" for k, v in fields).encode("utf-8") + b"\r\n" + block + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def payload_digest() -> Column:
    return F.sha2(F.coalesce("html", F.lit("")), 256)


def repeated_pages(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """page_id, digest and refers_to of payloads that an earlier page already has.

    Earlier means a smaller page_id. A page_id with several payloads has a row for each that is
    repeated. Payloads under min_bytes are never shared. Only ids and digests are shuffled.
    """
    html = F.coalesce("html", F.lit(""))
    slim = pages.where(F.octet_length(html) >= min_bytes).select("page_id", payload_digest().alias("digest"))
    first = slim.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return slim.join(first, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to")


def write_archives(pages: DataFrame, path: str, min_bytes: int = 100) -> None:
    """Write a record per page (page_id, url, html) to compressed archives in a new folder.

    A page whose payload an earlier page has becomes a revisit of that page. A null html is an
    empty payload and a null url becomes the record's id. Rows that repeat a page_id stay.

    Spark's text writer ends each value with a separator. Here that is the zero byte with
    which the member of a record under 16 MiB ends anyway; after larger ones it is padding,
    which gzip readers skip.
    """
    total = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    keys = ["page_id", "digest"]
    spread = pages.select("page_id", payload_digest().alias("digest"), "url", "html").repartition(total // (FILE_MB << 20) + 1, *keys)
    columns = spread.join(repeated_pages(pages, min_bytes).distinct(), keys, "left")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, digests, urls, refers = (batch.column(i).to_pylist() for i in (0, 1, 2, 4))
            held, size = [], 0
            for page_id, digest, url, html, first in zip(ids, digests, urls, batch.column(3).cast(pa.binary()), refers):
                payload = html.as_py() or b""
                name = f"urn:page:{page_id}"
                kind, other = ("response", None) if first is None else ("revisit", f"urn:page:{first}")
                member = gzip_member(record(kind, name, url or name, payload, digest, other))
                held.append(member[:-1] if member.endswith(b"\0") else member)
                size += len(held[-1])
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["value"])
                    held, size = [], 0
            if held:
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["value"])

    members = columns.mapInArrow(pack, "value binary").select(F.col("value").cast("string"))
    members.write.mode("errorifexists").option("lineSep", "\0").text(path)


def fits_digest(data: bytes, digest: str) -> bool:
    """Whether data has a digest such as sha1:..., in hexadecimal digits or base 32.

    A digest of another kind can't be checked and passes.
    """
    kind, _, value = digest.partition(":")
    kind = kind.lower().replace("-", "")
    if kind not in ("md5", "sha1", "sha256", "sha512"):
        return True
    found = hashlib.new(kind, data).digest()
    return value.rstrip("=").lower() in (found.hex(), base64.b32encode(found).decode("ascii").rstrip("=").lower())


def parse_record(data: bytes, at: int) -> tuple[int, dict | None, str]:
    """The plain record at a position: its end, its fields, and what is wrong if it fails.

    A header may have any length. It ends with an empty line, before the next version line.
    """
    line = VERSION_LINE.match(data, at)
    end = HEADER_END.search(data, line.end() - 2) if line else None
    if not end or not end[1]:
        return at, None, "no version line" if not line else "no end of header"
    lines = data[line.end() : end.start()].decode("utf-8", "replace").splitlines()
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    length = fields.get("content-length", "")
    if not length.isascii() or not length.isdigit():
        return at, None, "no length"
    stop = end.end() + int(length)
    if data[stop : stop + 4] != b"\r\n\r\n":
        return at, None, "wrong length"
    block = data[end.end() : stop]
    if not fits_digest(block, fields.get("warc-block-digest", "")):
        return at, None, "wrong block digest"
    return stop + 4, fields | {"block": block}, ""


def unpack_to_damage(unpacker, data: bytes) -> bytes:
    """What bytes with damage in them unpack to before it, to the last byte."""
    parts = []
    while len(data) > 1:
        trial, half = unpacker.copy(), len(data) // 2
        try:
            parts.append(trial.decompress(data[:half]))
            unpacker, data = trial, data[half:]
        except zlib.error:
            data = data[:half]
    try:
        while part := unpacker.decompress(data, 1):
            parts.append(part)
            data = unpacker.unconsumed_tail
    except zlib.error:
        pass
    return b"".join(parts)


def unpack_member(data: bytes, at: int) -> tuple[int, bytes, str]:
    """The gzip member at a position: where reading it ended, what it unpacks to, up to the
    damage if there is any, and what is wrong with it."""
    unpacker, parts, end = zlib.decompressobj(31), [], at
    while not unpacker.eof and end < len(data):
        before, piece = unpacker.copy(), data[end : end + READ_BYTES]
        end += len(piece)
        try:
            parts.append(unpacker.decompress(piece))
        except zlib.error:
            return end, b"".join([*parts, unpack_to_damage(before, piece)]), "damaged gzip member"
    return end - len(unpacker.unused_data), b"".join(parts), "" if unpacker.eof else "unfinished gzip member"


def member_records(plain: bytes, problem: str) -> list[tuple[dict | None, str]]:
    """Fields or problem of all records and gaps in what a gzip member unpacks to, in order,
    and last the member's own problem."""
    found, at = [], 0
    while at < len(plain):
        end, fields, wrong = parse_record(plain, at)
        if not fields:
            starts = (line.start() for line in VERSION_LINE.finditer(plain, at + 1))
            end = next((start for start in starts if parse_record(plain, start)[1]), len(plain))
            wrong += f", unpacked bytes {at} to {end} of the member"
        found.append((fields, wrong))
        at = end
    return [*found, (None, f"{problem}, {len(plain)} bytes unpacked")] if problem else found


def parse_at(data: bytes, at: int) -> tuple[int, list[tuple[dict | None, str]], str, bytes]:
    """The gzip member or plain record at a position: its end, its records and the gaps between
    them, what is wrong with it, and what it unpacks to if it is a damaged member.

    There are no records and gaps if no record is valid. In a damaged member each record is
    checked by itself, as in a plain archive.
    """
    if not data.startswith(GZIP_START, at):
        end, fields, problem = parse_record(data, at)
        return end, [(fields, "")] if fields else [], problem, b""
    end, plain, problem = unpack_member(data, at)
    found = member_records(plain, problem)
    if not any(fields for fields, _ in found):
        return at, [], problem or parse_record(plain, 0)[2], b""
    return end, found, problem, plain if problem else b""


def next_start(data: bytes, at: int, plain: bytes) -> int:
    """Where the next member or record with something valid starts after a position.

    A damaged member may hold records uncompressed. Those that are in `plain`, what it unpacks
    to, are passed over.
    """
    known = 0
    at += 1
    while start := STARTS.search(data, at):
        end, found, _, _ = parse_at(data, start.start())
        at = start.start() + 1
        if found:
            place = plain.find(data[start.start() : end], known)
            if place < 0:
                return start.start()
            known, at = place + end - start.start(), end
    return len(data)


def salvage(data: bytes) -> Iterator[tuple[int, int, dict | None, str]]:
    """Position, size, fields and problem of all records and gaps of an archive, in order.

    A gap has no fields; its problem is the one of the record that failed where it starts.
    Records and gaps within a gzip member have the position and size of the member. Zero bytes
    between records are padding.
    """
    at = 0
    while at < len(data):
        if data[at] == 0:
            at = re.compile(rb"\0+").match(data, at).end()
            continue
        end, found, problem, plain = parse_at(data, at)
        if problem:
            end = next_start(data, at, plain)
        for fields, wrong in found or [(None, problem)]:
            yield at, end - at, fields, wrong
        at = end


def to_row(file: str, at: int, size: int, fields: dict | None, problem: str) -> tuple:
    """A row of RECORD_SCHEMA; payload_bytes is the full payload's size, also for revisits."""
    if fields is None:
        return (file, at, size, problem, *[None] * 7)
    block, kind = fields["block"], fields.get("warc-type")
    n_bytes = len(block)
    if fields.get("content-type", "").startswith("application/http"):
        header, _, block = block.partition(b"\r\n\r\n")
        length = re.search(rb"(?i)\r\ncontent-length:\s*([0-9]+)", header)
        n_bytes = int(length[1]) if kind == "revisit" and length else len(block)
    ids = (fields.get(name, "").strip("<>") or None for name in ("warc-record-id", "warc-target-uri", "warc-refers-to"))
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
    return (file, at, size, None, kind, *ids, digest, n_bytes, None if kind == "revisit" else block)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Rows of RECORD_SCHEMA for all records and gaps of the archives in a folder.

    A row with a problem is a gap: `size` bytes from `position` on belong to no valid record, or
    are a gzip member of which the part that the problem names doesn't.
    A file is read as a whole, so archives should be cut at some hundred megabytes.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                held, size = [], 0
                for found in salvage(content.as_py()):
                    held.append(to_row(file, *found))
                    size += len(held[-1][-1] or b"")
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), ARROW_SCHEMA)], schema=ARROW_SCHEMA)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), ARROW_SCHEMA)], schema=ARROW_SCHEMA)

    return files.mapInArrow(read, RECORD_SCHEMA)


def run_page_archives(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive all pages and list the records that a reader finds in the archives.

    payload_digest is computed from the payload read back; a revisit has that of its header.
    A page without an id is listed without one.
    """
    path = out_dir or new_run_dir(spark, "archives")
    write_archives(tables.read_table(spark, data_dir, "pages"), path)
    number = lambda c: F.regexp_extract(c, "(-?[0-9]+)$", 1).try_cast("long")
    return read_archives(spark, path).where("problem is null").select(
        number("record_id").alias("page_id"), "payload_bytes",
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"), "record_type", number("refers_to").alias("refers_to"),
    )
