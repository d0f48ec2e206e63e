"""Web archives packed in ZIP files: write pages as WARC records and read them by range.

An archive holds two members that are stored, not compressed: the WARC file, with every record as
a gzip member of its own, and an index of record positions. A reader finds the members through the
ZIP directory at the end of the file, then fetches only the byte ranges it wants; nothing is
extracted. Files are opened with ``pyarrow.fs`` and may be on any store it knows.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicweave.llm.tables import read_table, saved
from topicweave.session import run_folder

WARC_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"
SPLIT_BYTES = 8 << 20
RECORD_COLUMNS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                  "payload_digest string")


def _header(lines: dict[str, str | None]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in lines.items() if v is not None).encode()


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                date: str) -> bytes:
    """One gzip-compressed record. A revisit (``refers_to`` is set) keeps the headers, not the payload."""
    http = b"HTTP/1.1 200 OK\r\n" + _header({
        "Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))}) + b"\r\n"
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = b"WARC/1.1\r\n" + _header({
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _urn(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": _urn(refers_to) if revisit else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }) + b"\r\n"
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def parse_record(raw: bytes) -> dict:
    """The fields of :data:`RECORD_COLUMNS`, and ``payload`` (None for a revisit), of one record.

    Records of other writers have no page number, and what their headers leave out is None.
    """
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block, http_fields = rest[:int(fields["Content-Length"])], {}
    payload = block
    if fields.get("Content-Type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        http_fields = dict(line.split(": ", 1) for line in http.decode("latin-1").split("\r\n")[1:] if ": " in line)
    number = lambda urn: int(found[1]) if (found := re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")) else None
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields.get("WARC-Payload-Digest", "")
    known = base64.b32decode(digest[5:]).hex() if digest.startswith("sha1:") else None
    size = http_fields.get("Content-Length")
    return {
        "page_id": number(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": number(fields.get("WARC-Refers-To")),
        "payload_bytes": (size and int(size)) if revisit else len(payload),
        "payload_digest": known if revisit else hashlib.sha1(payload).hexdigest(),
        "payload": None if revisit else payload,
    }


def zip_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """``name -> (position, length)`` of the stored members, from the central directory.

    Reads the directory and the members' short local headers only. Sizes and positions beyond 32
    bits come from the ZIP64 records. Compressed members have no range to read and are left out.
    """
    size = file.size()
    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end-of-directory record")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        record = struct.unpack_from("<Q", tail, end - 12)[0]
        count, length, start = struct.unpack_from("<QQQ", file.read_at(56, record), 32)
    directory, at, members = file.read_at(length, start), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_n, extra_n, note_n = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_n].decode()
        extra, k = directory[at + 46 + name_n:at + 46 + name_n + extra_n], 0
        while k + 4 <= len(extra):
            kind, n = struct.unpack_from("<HH", extra, k)
            if kind == 1:  # ZIP64: holds those of the three values that are all ones, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, k + 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            k += 4 + n
        if method == 0:
            name_l, extra_l = struct.unpack("<HH", file.read_at(4, header + 26))
            members[name] = (header + 30 + name_l + extra_l, packed)
        at += 46 + name_n + extra_n + note_n
    return members


def indexed_records(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Position and length of every record that the archive's indexes list, in the order of the file.

    An archive may hold several WARC members, and its indexes may be compressed and give numbers as text.
    """
    members = zip_members(file)
    archives = [n for n in members if n.startswith("archive/")]
    found = set()
    for name, (at, length) in members.items():
        if not re.fullmatch(r"indexes/.*\.cdxj?(\.gz)?", name):
            continue
        index = file.read_at(length, at)
        for line in (gzip.decompress(index) if name.endswith(".gz") else index).splitlines():
            if b"{" in line:
                entry = json.loads(line[line.index(b"{"):])
                member = f"archive/{entry['filename']}" if "filename" in entry else archives[0]
                found.add((members[member][0] + int(entry["offset"]), int(entry["length"])))
    return sorted(found)


def mark_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """``page_id, url, payload, digest, refers_to`` from ``page_id, url, html``.

    Among pages with equal payloads of at least ``min_bytes`` bytes, all but the one with the
    largest ``page_id`` refer to it. A null html is an empty payload.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url",
        F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    shared = saved(
        rows.filter(F.octet_length("payload") >= min_bytes).groupBy("digest")
        .agg(F.max("page_id").alias("newest"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"),
        "archive-shared-payloads")
    older = ~F.col("page_id").eqNullSafe(F.col("newest"))
    return rows.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(older, F.col("newest")).alias("refers_to"))


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one archive per task to ``folder``; returns ``path, records, bytes`` of each.

    Every attempt at a task writes a file of its own, and only the listed files count: a repeated
    or abandoned attempt leaves no record twice.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.wacz"
        index, position = [], 0
        with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w") as archive:
            with archive.open(WARC_MEMBER, "w", force_zip64=True) as warc:
                for batch in batches:
                    for row in zip(*[c.to_pylist() for c in batch.columns]):
                        record = warc_record(*row, date)
                        warc.write(record)
                        entry = {"offset": position, "length": len(record), "digest": row[3]}
                        index.append(f"{_urn(row[0])} {json.dumps(entry)}\n")
                        position += len(record)
            archive.writestr(INDEX_MEMBER, "".join(index))
        yield pa.RecordBatch.from_pydict(
            {"path": [f"{folder}/{name}"], "records": [len(index)], "bytes": [position]})

    written = records.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(
        write, "path string, records long, bytes long")
    return saved(written, "archive-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives in column ``path``, with :data:`RECORD_COLUMNS`.

    Each archive's index is cut into runs of neighbouring records of about 8 MB, which Spark
    deals out, so that one large archive is read by many tasks.
    """

    def splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    entries = indexed_records(file)
                runs: list[list[int]] = []
                for start, length in entries:
                    if not runs or runs[-1][1] + length > SPLIT_BYTES or sum(runs[-1]) != start:
                        runs.append([start, 0])
                    runs[-1][1] += length
                yield pa.RecordBatch.from_pydict(
                    {"path": pa.array([path] * len(runs), pa.string()),
                     "start": pa.array([r[0] for r in runs], pa.int64()),
                     "length": pa.array([r[1] for r in runs], pa.int64())})

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORD_COLUMNS.split(", ")]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        for batch in batches:
            for path, start, length in zip(*[c.to_pylist() for c in batch.columns]):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    left = file.read_at(length, start)
                found, at = [], 0
                while at < len(left):
                    member = zlib.decompressobj(31)
                    raw = member.decompress(left[at:at + 65_536])
                    at += min(65_536, len(left) - at)
                    while not member.eof:
                        raw += member.decompress(left[at:at + 65_536])
                        at += min(65_536, len(left) - at)
                    at -= len(member.unused_data)
                    found.append(parse_record(raw))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[n] for r in found], t) for n, t in zip(names, types)], names)

    listed = archives.select("path").repartition(max(1, archives.count()))
    runs = saved(listed.mapInArrow(splits, "path string, start long, length long"), "archive-runs")
    # An explicit number, as many as runs: Spark would put the few rows of the list into one task.
    return runs.repartition(max(1, runs.count())).mapInArrow(records, RECORD_COLUMNS)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then list every record as read back from the archives."""
    pages = mark_revisits(read_table(spark, data_dir, "pages"))
    archives = write_archives(pages, run_folder(spark, "page-archives"))
    return read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
