"""Web archives (WARC) compressed with a dictionary made from their own records.

An archive is a `.warc.zst` file: a skippable frame that holds a Zstandard
dictionary, then one frame for each record, compressed with that dictionary, so
a record can be read by itself. Spark's text writer writes the frames, because
it reaches every file system that Spark does. It puts a separator after each
row; the separator used here is an empty skippable frame, which readers pass
over.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections import deque
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_FRAME = 0x184D2A5D
SEPARATOR = "P*M\x18\x00\x00\x00\x00"  # skippable frame 0x184D2A50 of length 0
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 2 << 20
# Frames are handed to Spark in blocks, each one row; a new archive begins after so many blocks.
BLOCK_BYTES = 1 << 20
BLOCKS_PER_ARCHIVE = 64


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header(lines: list[tuple[str, object]]) -> bytes:
    """Named fields, without those that have no value; line ends within a value become spaces."""
    return "".join(f"{k}: {' '.join(str(v).splitlines())}\r\n" for k, v in lines if v is not None).encode()


def _urn(key) -> str:
    return f"<urn:page:{'' if key is None else key}>"


def make_record(key, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One WARC record: a response, or a revisit of the page `refers_to`, which leaves out the payload."""
    http = b"HTTP/1.1 200 OK\r\n" + _header(
        [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))]) + b"\r\n"
    block = http + (payload if refers_to is None else b"")
    revisit = [
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ("WARC-Refers-To", _urn(refers_to)),
    ]
    return b"WARC/1.1\r\n" + _header([
        ("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _urn(key)),
        ("WARC-Target-URI", url), ("WARC-Date", date), *(revisit if refers_to is not None else []),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block)),
    ]) + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A trained dictionary, or the records themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=3)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(
            b"".join(samples)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def compress_records(records: Iterator[bytes], block_bytes: int = BLOCK_BYTES) -> Iterator[bytes]:
    """Blocks of frames: every BLOCKS_PER_ARCHIVE blocks are an archive, with a dictionary built from its first records."""
    left = iter(records)
    while True:
        samples, held = [], 0
        for record in left:
            samples.append(record)
            held += len(record)
            if held >= SAMPLE_BYTES:
                break
        if not samples:
            return
        dictionary = _dictionary(samples)
        content = dictionary.as_bytes()
        compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
        block, blocks, samples = [struct.pack("<II", DICTIONARY_FRAME, len(content)) + content], 0, deque(samples)
        size = len(content)
        while blocks < BLOCKS_PER_ARCHIVE and (record := samples.popleft() if samples else next(left, None)) is not None:
            block.append(compressor.compress(record))
            size += len(block[-1])
            if size >= block_bytes:
                yield b"".join(block)
                block, size, blocks = [], 0, blocks + 1
        if block:
            yield b"".join(block)
        if samples:  # large records can fill an archive before its samples are used up
            left = chain(samples, left)


def _fields(stream) -> dict[str, str]:
    """Header lines up to the empty one."""
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.partition(b": ")
        found[name.decode()] = value.decode()
    return found


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """(WARC fields, HTTP fields, payload) of each record of an archive."""
    magic, size = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary")
    content = archive[8:8 + size]
    kind = zstandard.DICT_TYPE_FULLDICT if content[:4] == b"\x37\xa4\x30\xec" else zstandard.DICT_TYPE_RAWCONTENT
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content, dict_type=kind))
    stream = io.BufferedReader(reader.stream_reader(memoryview(archive)[8 + size:], read_across_frames=True), 1 << 17)
    while stream.readline():
        fields = _fields(stream)
        block = io.BytesIO(stream.read(int(fields["Content-Length"])))
        stream.read(4)
        block.readline()
        yield fields, _fields(block), block.read()


def write_archives(
    pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
    least_revisit: int = 0, date: datetime | None = None, block_bytes: int = BLOCK_BYTES,
) -> None:
    """Write one record for each page under `path`, in archives of about BLOCKS_PER_ARCHIVE blocks or less.

    Of pages with equal payloads of at least least_revisit bytes, that with the
    largest key is written as a response and the others as revisits of it. A
    null payload is empty; a null url is left out. Pages with a null key
    revisit like others, and are responses where no page with their payload has
    a key. Rows repeated with the largest key are all responses.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(pages[payload], F.lit("")).cast("binary")
    rows = pages.select(pages[key].alias("key"), pages[url].alias("url"), body.alias("body")).withColumn(
        "same", F.sha2("body", 256))
    keepers = (
        rows.where(F.octet_length("body") >= least_revisit)
        .groupBy("same").agg(F.max("key").alias("keeper"), F.count("*").alias("copies")).where("copies > 1")
    )
    linked = rows.join(keepers, "same", "left").select(
        "key", "url", "body", F.when(~F.col("key").eqNullSafe(F.col("keeper")), F.col("keeper")).alias("refers_to"))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            make_record(*(value.as_py() for value in row), stamp)
            for batch in batches for row in zip(batch["key"], batch["url"], batch["body"], batch["refers_to"])
        )
        for block in compress_records(records, block_bytes):
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["frames"])

    # Spark begins a new file where the next archive begins.
    linked.mapInArrow(frames, "frames binary").select(F.col("frames").cast("string").alias("value")) \
        .write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", BLOCKS_PER_ARCHIVE).text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives under `path`.

    Returns (page_id, url, payload_bytes, payload_digest, record_type,
    refers_to, payload); the payload of a revisit is null, its size and digest
    are those of the page it revisits. A response's digest is computed from its
    payload. Without `payloads` that column is left out.
    """
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    schema += ", payload binary" * payloads
    names = [part.split()[0] for part in schema.split(", ")]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()][:len(names)]

    def page(urn: str | None) -> int | None:
        digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["content"]:
                rows, held = [], 0
                for fields, http, body in read_records(archive.as_py()):
                    whole = fields["WARC-Type"] == "response"
                    rows.append((
                        page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), int(http["Content-Length"]),
                        payload_digest(body) if whole else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                        fields["WARC-Type"], page(fields.get("WARC-Refers-To")), body if whole else None,
                    )[:len(names)])
                    held += len(body) * payloads + 200
                    if held > SAMPLE_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, schema)
