"""WARC archives in seekable Zstandard bundles.

A bundle is one file of independent compressed frames, each with a group of
WARC records, and ends with a seek table in a frame that decompressors skip.
The index maps a record identifier to its bundle, frame and place within the
frame, so one record costs the reading of one frame.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.tables import stored
from casebook.runtime import fresh_dir

SKIPPABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "record_id string, bundle string, frame int, start long, length long"
RECORD = "record_id string, url string, record_type string, refers_to string, payload_digest string, payload binary"


def open_folder(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and the path on it of a URI or a local path."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = path[5:]
    return pyarrow.fs.FileSystem.from_uri(path)


def record_bytes(record_id: str, url: str | None, date: str, digest: str, refers_to: str | None, payload: bytes) -> bytes:
    """A WARC 1.1 response record, or a revisit record without payload if it refers to another record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url:
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join([*lines, "", ""]).encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """The columns of RECORD for one record."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    refers_to = fields.get("WARC-Refers-To")
    return (
        fields["WARC-Record-ID"][1:-1], fields.get("WARC-Target-URI"), fields["WARC-Type"], refers_to and refers_to[1:-1],
        fields["WARC-Payload-Digest"].removeprefix("sha256:"), None if refers_to else payload,
    )


def write_bundles(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", frame_bytes: int = 1 << 20) -> DataFrame:
    """Write ``records`` (record_id, url, payload_digest, refers_to, payload) to ``folder`` and return the index.

    Each task writes one bundle under a name of its own. The index holds what the
    successful attempts wrote, so a bundle left by a lost executor is never read.
    ``folder`` must be on a file system that all executors share. Frames hold
    about ``frame_bytes`` before compression; a longer record has its own frame.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, top = open_folder(folder)
        name = f"{uuid.uuid4().hex}.warc.zst"
        packer, frames, held, size, out = zstandard.ZstdCompressor(), [], [], 0, None

        def flush() -> None:
            packed = packer.compress(b"".join(held))
            out.write(packed)
            frames.append((len(packed), size))

        for batch in batches:
            places = []
            for row in batch.itertuples(index=False):
                if out is None:
                    files.create_dir(top, recursive=True)
                    out = files.open_output_stream(f"{top}/{name}", compression=None)
                data = record_bytes(row.record_id, row.url, date, row.payload_digest, row.refers_to, row.payload)
                if held and size + len(data) > frame_bytes:
                    flush()
                    held, size = [], 0
                places.append((row.record_id, name, len(frames), size, len(data)))
                held.append(data)
                size += len(data)
            yield pd.DataFrame(places, columns=["record_id", "bundle", "frame", "start", "length"])
        if out is not None:
            flush()
            table = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
            out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
            out.close()

    columns = records.select("record_id", "url", "payload_digest", "refers_to", "payload")
    return stored(columns.mapInPandas(write, INDEX), "warc-index")


def seek_table(file: pyarrow.NativeFile) -> list[tuple[int, int]]:
    """Start and compressed length of each frame of a bundle."""
    end = file.size()
    n, _, magic = struct.unpack("<IBI", file.read_at(9, end - 9))
    if magic != SEEKABLE:
        raise ValueError("the file has no seek table")
    sizes = [x[0] for x in struct.iter_unpack("<II", file.read_at(8 * n, end - 9 - 8 * n))]
    starts = [0]
    for size in sizes:
        starts.append(starts[-1] + size)
    return list(zip(starts, sizes))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` name, read from the bundles in ``folder``.

    Give a filtered index to read single records; only their frames are read.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, top = open_folder(folder)
        unpacker, name, at, text = zstandard.ZstdDecompressor(), None, None, b""
        for batch in batches:
            found, size = [], 0
            for row in batch.itertuples(index=False):
                if row.bundle != name:
                    name, at, file = row.bundle, None, files.open_input_file(f"{top}/{row.bundle}")
                    frames = seek_table(file)
                if row.frame != at:
                    at, (start, length) = row.frame, frames[row.frame]
                    text = unpacker.decompress(file.read_at(length, start))
                found.append(parse_record(text[row.start : row.start + row.length]))
                size += row.length
                if size > 32_000_000:
                    yield pd.DataFrame(found, columns=RECORD.replace(",", "").split()[::2])
                    found, size = [], 0
            yield pd.DataFrame(found, columns=RECORD.replace(",", "").split()[::2])

    by_frame = index.repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "start")
    return by_frame.mapInPandas(read, RECORD)


def page_records(pages: DataFrame, least: int = 100) -> DataFrame:
    """WARC records of ``pages`` (page_id, url, html), with repeated payloads marked.

    Of equal payloads of at least ``least`` bytes, the page with the smallest
    page_id keeps the payload and the others refer to it. Rows that repeat this
    page_id as well are written in full, as is every null or short html and every
    page without an id. Only digests are grouped; payloads of hot groups stay
    spread because a join may split them.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("payload_digest", F.sha2("payload", 256))
    long = F.octet_length("payload") >= least
    firsts = rows.filter(long).groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    firsts = firsts.filter("n > 1").select(F.col("payload_digest").alias("of"), "first")
    key = F.when(long, F.col("payload_digest")).otherwise(F.concat(F.lit("short "), F.xxhash64("page_id", "url").cast("string")))
    joined = rows.withColumn("key", key).join(firsts, F.col("key") == F.col("of"), "left")
    name = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    refers_to = F.when(F.col("page_id") != F.col("first"), F.concat(F.lit("urn:page:"), F.col("first").cast("string")))
    return joined.select(name.alias("record_id"), "url", "payload_digest", refers_to.alias("refers_to"), "payload")


def page_archives_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Archive all pages in ``folder`` (default: a new one under the checkpoint folder) and report what reads back."""
    folder = folder or fresh_dir(spark, "bundles")
    index = write_bundles(page_records(spark.read.parquet(f"{tables_dir}/pages.parquet")), folder)
    page = lambda c: F.when(F.length(c) > 9, F.substring(F.col(c), 10, 30)).cast("long")
    read = read_records(index, folder).select(
        page("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("own_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"),
    )
    read = stored(read, "archived")
    full = read.filter("record_type = 'response'").select(F.col("payload_digest").alias("of"), "own_bytes").groupBy("of").agg(
        F.max("own_bytes").alias("full_bytes")
    )
    revisits = read.filter("record_type = 'revisit'").join(full, F.col("payload_digest") == F.col("of"), "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    responses = read.filter("record_type = 'response'").withColumnRenamed("own_bytes", "payload_bytes")
    return responses.select(columns).unionByName(revisits.withColumnRenamed("full_bytes", "payload_bytes").select(columns))
