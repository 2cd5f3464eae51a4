"""WARC archives of crawled pages, with an index that finds captures by address.

Every task writes its records to archive files of its own.  Pages whose payload
another page has, too, become short revisit records.  The index is sorted by
reversed-host keys (``com,example)/path``) and cut into compressed blocks; each
index file ends with a sparse directory of its blocks.  A lookup searches the
first keys of the index files, then one directory, and reads only the blocks and
records that it needs.

A task that runs again writes new files, and only the files of finished tasks
are listed, so lost executors leave unused files but no wrong records.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import groupby

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refundlens.llm.url_filter import host
from refundlens.operators.joins import lookup_join
from refundlens.session import materialize, ship_package
from refundlens.sources.storage import new_attempt, shared_dir

#: An archive file is closed once it holds this many bytes.
FILE_BYTES = 1 << 30
#: Index lines in one compressed block.
BLOCK_LINES = 3000
#: Records closer than this are fetched by one read, and reads hold at most eight times as much (or one record).
READ_GAP = 1 << 20

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: Column) -> Column:
    """Sort key of an address: host labels in reverse, then path and query; addresses of one site stand together.

    Fragments, upper case in hosts and the kind of white space make no difference.  Null and addresses without ``://``
    keep their text.
    """
    labels = F.array_join(F.reverse(F.split(host(url), r"\.")), ",")
    rest = F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^#]*)", 1)
    key = F.when(F.contains(url, F.lit("://")), F.concat(labels, F.lit(")"), rest)).otherwise(F.coalesce(url, F.lit("")))
    return F.regexp_replace(key, r"[\s\x00-\x1F]", "%20")


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _member(kind: str, page: int | None, first: int | None, url: str | None, payload: bytes, date: str) -> bytes:
    """One compressed record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if kind == "revisit" else http + payload
    head = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:x-page:{'' if page is None else page}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\s\x00-\x1f]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url))
    if kind == "revisit":
        head += [f"WARC-Refers-To: <urn:x-page:{first}>", f"WARC-Profile: {_REVISIT}"]
    return _gzip(b"WARC/1.1\r\n" + "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n")


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(data) + packer.flush()


class _Output:
    """A new file in ``folder``, on any file system that Arrow can open."""

    def __init__(self, folder: str, ending: str) -> None:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        self.name, self.size = f"{uuid.uuid4().hex}.{ending}", 0
        self.stream = files.open_output_stream(f"{root}/{self.name}", compression=None)

    def add(self, data: bytes) -> int:
        """Write ``data`` and return where it starts."""
        self.stream.write(data)
        self.size += len(data)
        return self.size - len(data)


def _write_records(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    out = None
    for batch in batches:
        names, starts, sizes = [], [], []
        for page, url, html, revisit, first in zip(*(c for c in batch.columns[1:])):
            if out is None or out.size >= FILE_BYTES:
                if out:
                    out.stream.close()
                out = _Output(folder, "warc.gz")
                fields = b"software: refundlens\r\nformat: WARC File Format 1.1\r\n"
                out.add(_gzip(f"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:{uuid.uuid4()}>\r\nWARC-Date: {date}\r\n"
                              f"Content-Type: application/warc-fields\r\nContent-Length: {len(fields)}\r\n\r\n".encode() + fields + b"\r\n\r\n"))
            member = _member("revisit" if revisit.as_py() else "response", page.as_py(), first.as_py(), url.as_py(), (html.as_py() or "").encode(), date)
            names.append(out.name)
            starts.append(out.add(member))
            sizes.append(len(member))
        yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())],
                              names=["key", "file", "start", "size"])
    if out:
        out.stream.close()


def _write_index(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write the sorted captures of one task as blocks of lines, then the directory of the blocks."""
    out, lines, directory, last = None, [], [], ""

    def close_block() -> None:
        data = zlib.compress("\n".join(lines).encode())
        directory.append([lines[0].partition(" ")[0], out.add(data), len(data)])
        lines.clear()

    for batch in batches:
        for key, file, start, size in zip(*(c.to_pylist() for c in batch.columns)):
            out = out or _Output(folder, "cdx")
            lines.append(f"{key} {json.dumps({'filename': file, 'offset': start, 'length': size})}")
            last = key
            if len(lines) == BLOCK_LINES:
                close_block()
    if out is None:
        return
    if lines:
        close_block()
    data = zlib.compress(json.dumps(directory).encode())
    row = [directory[0][0]], [last], [out.name], [out.add(data)], [len(data)]
    out.stream.close()
    yield pa.record_batch([pa.array(x) for x in row], names=["first", "last", "file", "start", "size"])


@dataclass
class Archive:
    """A written archive: its folder holds ``warc`` and ``index`` files, and the table ``parts`` of the index files."""

    spark: SparkSession
    folder: str

    def parts(self) -> list[tuple[bytes, bytes, str, int, int]]:
        """First and last key, name and directory of every index file: as many rows as tasks wrote the index."""
        rows = self.spark.read.parquet(f"{self.folder}/parts").collect()
        return sorted((r["first"].encode(), r["last"].encode(), r["file"], r["start"], r["size"]) for r in rows)


def _repeats(pages: DataFrame) -> DataFrame:
    """``page_id`` and ``sha`` of the pages whose payload a page with a smaller id has, and that page as ``original``."""
    known = materialize(pages.select("page_id", "sha").distinct())
    firsts = known.groupBy("sha").agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    return lookup_join(known, firsts, "sha", "inner", broadcast=False).where("not page_id <=> original")


def write_archive(pages: DataFrame, folder: str) -> Archive:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``; other columns are ignored) and index them.

    Of pages with equal payloads the one with the smallest id is a response, the others are revisits of it.  Null
    html is an empty payload.  Pages without an id revisit an equal page that has one; without any such page they are
    responses, as are exact copies of the row of a response.  An empty table gives an empty archive.  ``folder`` must
    be new, and a place that all executors share.
    """
    ship_package(pages.sparkSession)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("sha"))
    repeats = _repeats(rows).select(F.col("page_id").alias("page"), F.col("sha").alias("equal"), "original", F.lit(True).alias("revisit"))
    same = F.col("page_id").eqNullSafe(F.col("page")) & (F.col("sha") == F.col("equal"))
    typed = rows.join(repeats.hint("shuffle_hash"), same, "left").select(url_key(F.col("url")).alias("key"), "page_id", "url", "html", "revisit", "original")
    captures = materialize(typed.mapInArrow(partial(_write_records, folder=f"{folder}/warc", date=date), "key string, file string, start long, size long"))
    (captures.repartitionByRange("key", "file", "start").sortWithinPartitions("key", "file", "start")
     .mapInArrow(partial(_write_index, folder=f"{folder}/index"), "first string, last string, file string, start long, size long")
     .write.parquet(f"{folder}/parts"))
    return Archive(pages.sparkSession, folder)


def _read(folder: str, name: str, start: int, size: int) -> bytes:
    files, root = FileSystem.from_uri(folder)
    with files.open_input_file(f"{root}/{name}") as f:
        return f.read_at(size, start)


def _locate(batches: Iterator[pa.RecordBatch], folder: str, parts) -> Iterator[pa.RecordBatch]:
    """Blocks that may hold each key: a search over the index files, then in the directory of each that fits."""
    @lru_cache(64)
    def directory(name: str, start: int, size: int):
        blocks = json.loads(zlib.decompress(_read(folder, name, start, size)))
        return [b[0].encode() for b in blocks], blocks

    firsts, lasts = [p[0] for p in parts], [p[1] for p in parts]
    for batch in batches:
        for key in batch.column(0).to_pylist():
            wanted, found = key.encode(), []
            for _, _, name, start, size in parts[bisect_left(lasts, wanted) : bisect_right(firsts, wanted)]:
                keys, blocks = directory(name, start, size)
                found += [(key, name, at, n) for _, at, n in blocks[max(0, bisect_left(keys, wanted) - 1) : bisect_right(keys, wanted)]]
            if found:
                yield pa.record_batch([pa.array(x) for x in zip(*found)], names=["key", "file", "start", "size"])


def _read_blocks(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """The captures of each wanted key in each block; rows come sorted by block, so each is read once."""
    @lru_cache(1)
    def lines(name: str, start: int, size: int) -> dict[str, list[dict]]:
        pairs = (line.partition(" ")[::2] for line in zlib.decompress(_read(folder, name, start, size)).decode().split("\n"))
        return {key: [json.loads(x[1]) for x in same] for key, same in groupby(pairs, key=lambda x: x[0])}

    for batch in batches:
        found = [x for key, *block in zip(*(c.to_pylist() for c in batch.columns)) for x in lines(*block).get(key, ())]
        yield pa.record_batch([pa.array([x[k] for x in found], t) for k, t in (("filename", pa.string()), ("offset", pa.int64()), ("length", pa.int64()))],
                              names=["file", "start", "size"])


def parse_record(data: bytes) -> tuple:
    """Page id, address, type, id of the page revisited, payload digest and size, and payload (None in revisits) of a record."""
    head, _, body = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b": ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or sha1_base32(payload) != digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    page, first = (fields.get(name, "").removeprefix("<urn:x-page:").removesuffix(">") for name in ("WARC-Record-ID", "WARC-Refers-To"))
    return int(page) if page else None, fields.get("WARC-Target-URI"), kind, int(first) if first else None, digest, size, payload if kind == "response" else None


_RECORD = (("page_id", pa.int64(), "long"), ("url", pa.string(), "string"), ("record_type", pa.string(), "string"), ("refers_to", pa.int64(), "long"),
           ("payload_digest", pa.string(), "string"), ("payload_bytes", pa.int64(), "long"), ("payload", pa.binary(), "binary"))


def _read_records(batches: Iterator[pa.RecordBatch], folder: str, width: int) -> Iterator[pa.RecordBatch]:
    """Parse records that come sorted by file and place; neighbours share one read."""
    def reads(rows):
        near = []
        for row in rows:
            if near and (row[0] != near[0][0] or row[1] > near[-1][1] + near[-1][2] + READ_GAP or row[1] + row[2] > near[0][1] + 8 * READ_GAP):
                yield near
                near = []
            near.append(row)
        if near:
            yield near

    for batch in batches:
        for near in reads(zip(*(c.to_pylist() for c in batch.columns))):
            name, start = near[0][:2]
            data = _read(folder, name, start, near[-1][1] + near[-1][2] - start)
            records = zip(*(parse_record(data[at - start : at - start + size])[:width] for _, at, size in near))
            yield pa.record_batch([pa.array(x, kind) for x, (_, kind, _) in zip(records, _RECORD)], names=[c[0] for c in _RECORD[:width]])


def read_captures(archive: Archive, urls: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the addresses in the column ``url`` of ``urls``, each once: page, type, digest, size and ``payload``.

    Repeated and unknown addresses are no error.  Payloads are checked against their digests even if not returned.
    """
    ship_package(urls.sparkSession)
    parts, width = archive.parts(), len(_RECORD) if payloads else len(_RECORD) - 1
    keys = urls.select(url_key(F.col("url")).alias("key")).distinct()
    blocks = keys.mapInArrow(partial(_locate, folder=f"{archive.folder}/index", parts=parts), "key string, file string, start long, size long")
    # Rebalancing splits the rows of a block that very many keys want.
    captures = (blocks.hint("rebalance", F.col("file"), F.col("start")).sortWithinPartitions("file", "start")
                .mapInArrow(partial(_read_blocks, folder=f"{archive.folder}/index"), "file string, start long, size long"))
    stretch = F.floor(F.col("start") / (64 * READ_GAP))
    schema = ", ".join(f"{name} {kind}" for name, _, kind in _RECORD[:width])
    return (captures.withColumn("stretch", stretch).repartition("file", "stretch").sortWithinPartitions("file", "start").drop("stretch")
            .mapInArrow(partial(_read_records, folder=f"{archive.folder}/warc", width=width), schema))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all crawled pages, then read every record back through the index."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    archive = write_archive(pages, new_attempt(f"{shared_dir(spark)}/warc"))
    return read_captures(archive, pages, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
