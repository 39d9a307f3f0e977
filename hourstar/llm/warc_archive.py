"""Web archives as ``.warc.zst`` files with a shared dictionary.

A Zstandard dictionary is built from a bounded sample of records.  Every archive
starts with it in a skippable frame; every record is a frame of its own, so one
can be read without the others.  Repeated payloads are stored once, later
records revisit them.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourstar.llm.common import new_folder, stored

DICTIONARY_FRAME = 0x184D2A5D
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "<urn:page:{}>"


def build_dictionary(samples: list[bytes], size: int) -> bytes:
    """Dictionary trained on ``samples``; too few to train on are taken as they are."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def sample_starts(pages: DataFrame, id_col: str, payload_col: str, rows: int, row_bytes: int) -> list[bytes]:
    """The first ``row_bytes`` bytes of up to ``rows`` payloads, spread evenly over all ids.

    Ids are chosen first, so no task sends or gathers more than the sample.
    Empty payloads are left out.
    """
    place = F.xxhash64(id_col)
    last = pages.select(place.alias("place")).orderBy("place").limit(rows).agg(F.max("place")).first()[0]
    starts = pages.where(place <= F.lit(last)).select(place.alias("place"), F.substring(F.col(payload_col).cast("binary"), 1, row_bytes).alias("start"))
    return [bytes(r["start"]) for r in starts.where(F.length("start") > 0).orderBy("place", "start").limit(rows).collect()]


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def record(page: dict, date: str) -> bytes:
    """One WARC record; a revisit holds the HTTP headers only."""
    payload = page["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if page["refers_to"] is not None else http + payload
    headers = [
        "WARC/1.1", f"WARC-Type: {'response' if page['refers_to'] is None else 'revisit'}", f"WARC-Record-ID: {_ID.format(page['id'])}", f"WARC-Date: {date}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
    ]
    if page["url"]:
        headers.append("WARC-Target-URI: " + "".join(page["url"].split()))
    if page["refers_to"] is not None:
        headers += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {_ID.format(page['refers_to'])}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    revisit_from: int = 1000, sample_rows: int = 2000, sample_bytes: int = 16_384, dictionary_size: int = 110_000,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per row into archives below ``folder`` and return their list ``path, records``.

    Of equal payloads of at least ``revisit_from`` bytes the one with the largest
    id is a response, the others revisit it.  Null payloads are empty.  Rows that
    repeat id and payload are all responses.  ``folder`` must be one that all
    executors share.  A task that is tried again writes new archives; only those
    in the returned list count.  An empty table makes an empty list.  The
    dictionary is built from the first ``sample_bytes`` of ``sample_rows`` payloads;
    every record is compressed whole, whatever the dictionary holds.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"))
    repeated = stored(
        rows.where(F.length("payload") >= revisit_from).groupBy(F.sha1("payload").alias("digest"), F.length("payload").alias("size"))
        .agg(F.max("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "repeated-payloads",
    )
    same = (F.sha1("payload") == F.col("digest")) & (F.length("payload") == F.col("size"))
    rows = rows.join(repeated, same, "left").select(
        "id", "url", "payload", F.when(~F.col("id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to"))
    shared = build_dictionary(sample_starts(pages, id_col, payload_col, sample_rows, sample_bytes), dictionary_size)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(folder)
        compressor = zstandard.ZstdCompressor(dict_data=_dictionary(shared))
        out, name, records, number = None, "", 0, 0

        def done() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"path": [name], "records": pa.array([records], pa.int64())})

        for batch in batches:
            for page in batch.to_pylist():
                if out is not None and out.tell() >= archive_bytes:
                    yield done()
                    out = None
                if out is None:
                    name, records, number = f"pages-{TaskContext.get().taskAttemptId():08d}-{number:04d}.warc.zst", 0, number + 1
                    out = files.open_output_stream(f"{base}/{name}", compression=None)
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(shared)) + shared)
                out.write(compressor.compress(record(page, date)))
                records += 1
        if out is not None:
            yield done()

    listed = stored(rows.mapInArrow(write, "path string, records long"), "archive-list")
    return listed.withColumn("path", F.concat(F.lit(folder.rstrip("/") + "/"), "path"))


def records_of(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an open archive."""
    _, size = struct.unpack("<II", stream.read(8))
    reader = zstandard.ZstdDecompressor(dict_data=_dictionary(stream.read(size))).stream_reader(stream, read_across_frames=True)
    lines = io.BufferedReader(reader, 1 << 20)
    while lines.readline():  # the version line
        headers = {}
        while (line := lines.readline().strip()):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        yield headers, lines.read(int(headers["Content-Length"]))
        lines.read(4)


def _page(headers: dict[str, str], block: bytes) -> dict:
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda name: None if (x := headers[name][len("<urn:page:") : -1]) == "None" else int(x)
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
    response = headers["WARC-Type"] == "response"
    if response and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"damaged payload in record {headers['WARC-Record-ID']}")
    return {
        "page_id": number("WARC-Record-ID"), "url": headers.get("WARC-Target-URI"), "record_type": headers["WARC-Type"],
        "refers_to": None if response else number("WARC-Refers-To"), "payload_digest": digest.hex(),
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload": payload if response else None,
    }


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """One row per record of the listed ``path``s, each payload checked against its digest.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest`` (SHA-1 in
    hex) and ``payload_bytes``, both of the full payload also for revisits, and
    ``payload`` (null for revisits) unless left out.
    """
    names = ["page_id long", "url string", "record_type string", "refers_to long", "payload_digest string", "payload_bytes long"] + ["payload binary"] * with_payload
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(n.split()[0], kinds[n.split()[1]]) for n in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                files, name = fs.FileSystem.from_uri(path)
                pages, size = [], 0
                with files.open_input_stream(name, compression=None) as stream:
                    for headers, block in records_of(stream):
                        pages.append(_page(headers, block))
                        size += len(block) if with_payload else 100
                        if size > 8_000_000:
                            yield pa.RecordBatch.from_pylist(pages, schema)
                            pages, size = [], 0
                yield pa.RecordBatch.from_pylist(pages, schema)

    tasks = max(archives.count(), 1)
    return archives.select("path").repartition(tasks, "path").mapInArrow(read, ", ".join(names))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in a new shared folder and read the records back, without payloads."""
    return read_archives(write_archives(pages, new_folder(pages, "archives")), with_payload=False)
