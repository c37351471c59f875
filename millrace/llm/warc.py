"""Web archives: one compressed WARC record per page, and a reader that survives damage.

The reader checks every record. Where a check fails it searches for the next compressed member or
version line that starts a valid record, goes on there, and reports the bytes between as a gap. It
does so within the unpacked content of a member too, and keeps what a damaged member holds before its break.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from millrace.llm.common import read_table, small_side, written
from millrace.session import scratch_path

#: Pages whose payload has this many bytes are stored once; equal ones refer to the stored page.
LEAST_REVISIT = 1000
#: Bytes after which an archive file is closed and the next one begins.
FILE_BYTES = 16_000_000
GZIP, VERSION = b"\x1f\x8b\x08", b"WARC/1."
START = re.compile(re.escape(GZIP) + b"|" + re.escape(VERSION))
PAGE = "urn:page:"
#: Digests that are checked; archives may name others.
DIGESTS = ("md5", "sha1", "sha256", "sha512")
CHUNKED = re.compile(rb"(?im)^transfer-encoding:[^\r\n]*chunked")
READ = ("path string, offset long, end long, record_type string, page_id long, refers_to long, url string, "
        "payload_bytes long, payload_digest string, payload binary, problem string")


def record(page: dict, payload: bytes) -> bytes:
    """One WARC record; ``page`` has the columns of ``page_records``. A revisit holds no payload."""
    revisit = page["record_type"] == "revisit"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": f"<{PAGE}{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page["url"] or ""),
        "WARC-Payload-Digest": f"sha1:{page['payload_digest']}",
        "WARC-Payload-Length": str(page["payload_bytes"]),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields["WARC-Refers-To"] = f"<{PAGE}{page['refers_to']}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def member(data: bytes, start: int) -> tuple[bytes, int, str | None]:
    """The content of the compressed member at ``start``, where it ends, and what broke it off, if anything.

    A failing call gives no output, so the stretch before a break is unpacked again in smaller steps.
    """
    unpack, out, at, step = zlib.decompressobj(31), [], start, 65536
    while not unpack.eof:
        if at >= len(data):
            return b"".join(out), len(data), "compressed member is cut off"
        before = unpack.copy()
        try:
            out.append(unpack.decompress(data[at:at + step]))
            at += step
        except zlib.error as error:
            if step == 1:
                return b"".join(out), at, str(error)
            unpack, step = before, step // 16
    return b"".join(out), min(at, len(data)) - len(unpack.unused_data), None


def packed_size(data: bytes, start: int, size: int) -> int:
    """Bytes of the compressed member at ``start`` that hold the first ``size`` bytes of its content."""
    unpack, at = zlib.decompressobj(31), start
    while size > 0:
        piece = data[at:at + 65536]
        size -= len(unpack.decompress(piece, size))
        at += len(piece) - len(unpack.unconsumed_tail) - len(unpack.unused_data)
    return at - start


def matches(label: str, payload: bytes) -> bool:
    """Whether ``payload`` has the digest ``kind:value``, in hex or base32; of an unknown kind it may have any."""
    kind, _, value = label.partition(":")
    name = kind.lower().replace("-", "")
    if name not in DIGESTS:
        return True
    digest = hashlib.new(name, payload).digest()
    return value.lower() == digest.hex() or value.upper().rstrip("=") == base64.b32encode(digest).decode().rstrip("=")


def parsed(data: bytes, start: int) -> tuple[dict, int]:
    """The record whose version line is at ``start`` and where it ends; raises if a check fails."""
    head_end = data.find(b"\r\n\r\n", start)
    if not data.startswith(VERSION, start) or head_end < 0:
        raise ValueError("no record header")
    lines = data[start:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    size = fields.get("content-length", "")
    if not size.isdecimal():
        raise ValueError("no content length")
    end = head_end + 4 + int(size)
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    http = fields.get("content-type", "").lower().startswith("application/http")
    body = data.find(b"\r\n\r\n", head_end + 4, end) if http else -1
    payload = data[body + 4:end] if body >= 0 else data[head_end + 4:end]
    label = fields.get("warc-payload-digest", "")
    digest, kind = label.removeprefix("sha1:"), fields.get("warc-type", "")
    # The digest of a payload sent in chunks may have been taken before or after they were joined.
    chunked = body >= 0 and CHUNKED.search(data, head_end + 4, body + 2)
    if kind != "revisit" and not chunked and not matches(label, payload):
        raise ValueError("payload does not match its digest")
    number = lambda name: int(x) if (x := fields.get(name, "").strip("<>").removeprefix(PAGE)).isdecimal() else None
    return {"record_type": kind, "page_id": number("warc-record-id"), "refers_to": number("warc-refers-to"),
            "url": fields.get("warc-target-uri"), "payload_digest": digest,
            "payload_bytes": int(fields.get("warc-payload-length", len(payload))),
            "payload": None if kind == "revisit" else payload}, end + 4


def unpacked_records(content: bytes) -> Iterator[tuple[int, dict]]:
    """Every valid record of a member's content and a ``gap`` for each stretch without one, with their ends."""
    at, bad_from, problem = 0, None, None
    while at < len(content):
        try:
            fields, end = parsed(content, at)
        except ValueError as error:
            if bad_from is None:
                bad_from, problem = at, str(error)
            following = content.find(VERSION, at + 1)
            at = following if following >= 0 else len(content)
            continue
        if bad_from is not None:
            yield at, {"record_type": "gap", "problem": f"{problem} (unpacked bytes {bad_from} to {at})"}
            bad_from = None
        yield end, fields
        at = end
    if bad_from is not None:
        yield at, {"record_type": "gap", "problem": f"{problem} (unpacked bytes {bad_from} to {at})"}


def salvage(data: bytes) -> Iterator[dict]:
    """Every valid record of an archive file, and a ``gap`` for each stretch that holds none.

    Records and gaps within a compressed member have the member's place.
    """
    at, bad_from, problem = 0, None, None
    while at < len(data):
        found, broken, end = [], None, at + 1
        if data.startswith(GZIP, at):
            content, member_end, broken = member(data, at)
            found = list(unpacked_records(content))
            last = max((size for size, fields in found if "problem" not in fields), default=0)
            failed = broken or (found[0][1]["problem"] if found and not last else None)
            if broken:
                # What follows the last valid record belongs to the break.
                found = [x for x in found if x[0] <= last]
                # Without its last byte, as the call for that one would run on into the break.
                end = at + packed_size(data, at, last - 1) if last else at + 1
            else:
                end = member_end
            if last:
                failed = None
        else:
            try:
                fields, end = parsed(data, at)
                found, failed = [(end, fields)], None
            except ValueError as error:
                failed = str(error)
        if failed:
            if bad_from is None:
                bad_from, problem = at, failed
        else:
            if bad_from is not None:
                yield {"record_type": "gap", "offset": bad_from, "end": at, "problem": problem}
                bad_from = None
            for _, fields in found:
                yield fields | {"offset": at, "end": end}
            if broken:
                bad_from, problem = end, broken
        at = end
        if bad_from is not None:
            following = START.search(data, at)
            at = following.start() if following else len(data)
    if bad_from is not None:
        yield {"record_type": "gap", "offset": bad_from, "end": len(data), "problem": problem}


def page_records(pages: DataFrame) -> DataFrame:
    """``pages`` with digests, and for each page whether its payload is stored or refers to another.

    Of equal payloads of at least ``LEAST_REVISIT`` bytes the page with the largest id is stored.
    A null ``html`` is an empty payload; pages without ``page_id`` are always stored.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumns({"payload_bytes": F.octet_length("html").cast("long"),
                               "payload_digest": F.sha1(F.encode("html", "UTF-8"))})
    equal = written(pages.where(F.col("payload_bytes") >= LEAST_REVISIT).groupBy("payload_digest")
                    .agg(F.max("page_id").alias("stored"), F.count("*").alias("pages")).where("pages > 1"),
                    "equal-payloads").drop("pages")
    revisit = F.col("stored") != F.col("page_id")
    return (pages.join(small_side(equal, equal.count()), "payload_digest", "left")
            .withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
            .withColumn("refers_to", F.when(revisit, F.col("stored"))).drop("stored"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` as compressed archives into ``folder``; give each file's path, records and bytes.

    Every task names its files by its own number and writes pages in order, so a repeated task
    writes the same files again. A file appears under its name only when it is complete.
    """
    def run(batches):
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        context = TaskContext.get()
        done: list[tuple[str, int, int]] = []
        members: list[bytes] = []

        def close() -> None:
            name = f"{root}/pages-{context.partitionId():05d}-{len(done):04d}.warc.gz"
            part = f"{root}/_{context.taskAttemptId()}.part"
            with store.open_output_stream(part, compression=None) as out:
                for data in members:
                    out.write(data)
            store.move(part, name)
            done.append((name, len(members), sum(map(len, members))))
            members.clear()

        size = 0
        for batch in batches:
            payloads = batch.column("html")
            for page, payload in zip(batch.drop_columns("html").to_pylist(), payloads):
                pack = zlib.compressobj(6, zlib.DEFLATED, 31)
                members.append(pack.compress(record(page, payload.as_py().encode("utf-8"))) + pack.flush())
                size += len(members[-1])
                if size >= FILE_BYTES:
                    close()
                    size = 0
        if members:
            close()
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
            zip(*done) if done else ([], [], []), (pa.string(), pa.int64(), pa.int64()))],
            names=["path", "records", "bytes"])

    return written(page_records(pages).sortWithinPartitions("page_id", "url")
                   .mapInArrow(run, "path string, records long, bytes long"), "archive-files")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archives in ``folder``, with file and byte offsets.

    Gaps have ``record_type`` ``gap`` and say in ``problem`` which check failed first.
    """
    names = [x.split()[0] for x in READ.split(", ")]

    def run(batches):
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                rows = [[] for _ in names]
                for found in salvage(content.as_py()):
                    found["path"] = path.as_py()
                    if not payloads:
                        found["payload"] = None
                    for values, name in zip(rows, names):
                        values.append(found.get(name))
                types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, types[t.split()[1]]) for x, t in zip(rows, READ.split(", "))], names=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    return files.select("path", "content").mapInArrow(run, READ)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives, read these back, and tell how each page is stored."""
    folder = scratch_path(spark, "archives")
    if write_archives(read_table(spark, data_dir, "pages"), folder).agg(F.sum("records")).first()[0] is None:
        return spark.createDataFrame([], "page_id long, payload_bytes long, payload_digest string, "
                                         "record_type string, refers_to long")
    return read_archives(spark, folder, payloads=False).where("record_type != 'gap'").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
