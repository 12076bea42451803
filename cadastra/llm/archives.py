"""WARC archives whose records are compressed with a shared Zstandard dictionary.

An archive begins with a skippable frame that holds the dictionary, trained on its first
records.  Each record is a frame of its own, so single records can be read by offset.
Pages with equal content are stored once; the others are revisit records that name it.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.llm.shared_files import attempt_name, create, local_path
from cadastra.llm.tasks import map_batches
from cadastra.llm.text import stored
from cadastra.session import job_dir

#: First word of the skippable frame with the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 1 << 16

#: Bytes of an archive's first records on which its dictionary is trained.
TRAINING_BYTES = 1 << 22

IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def first_pages(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Of each content of `least_bytes` or more that several pages share, its digest and the
    smallest id.  pages: page_id, digest and bytes."""
    return (pages.where(F.col("bytes") >= least_bytes).groupBy("digest")
            .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))


def record(page: dict, date: str) -> bytes:
    """A page's WARC record: the full response, or a revisit of the page `first`, whose
    HTTP header still states the content's length."""
    payload, revisit = page["payload"], page["first"] is not None and page["first"] != page["page_id"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    url = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page["url"] or "")
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _urn(page["page_id"])), ("WARC-Date", date),
              *([("WARC-Target-URI", url)] if url else []), *([("WARC-Profile", IDENTICAL), ("WARC-Refers-To", _urn(page["first"]))] if revisit else []),
              ("WARC-Payload-Digest", f"sha256:{page['digest']}"), ("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def train(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary of the samples; where they are too few to train on, their own bytes."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=1024, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[-DICTIONARY_BYTES:])


def write_archive(out, records: Iterable[bytes]) -> int:
    """Write the dictionary frame and all records; returns their number."""
    records, samples, size = iter(records), [], 0
    for one in records:
        samples.append(one)
        size += len(one)
        if size >= TRAINING_BYTES:
            break
    dictionary = train(samples)
    content = dictionary.as_bytes()
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
    compressor, n = zstandard.ZstdCompressor(level=3, dict_data=dictionary), 0
    for one in chain(samples, records):
        out.write(compressor.compress(one))
        n += 1
    return n


def read_archive(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and content block of each record, one after the other."""
    with open(path, "rb") as file:
        kind, size = struct.unpack("<II", file.read(8))
        if kind != DICTIONARY_FRAME:
            raise ValueError(f"{path} doesn't begin with a dictionary frame")
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(file.read(size)))
        with reader.stream_reader(file, read_across_frames=True) as stream:
            rest = b""
            while True:
                while (end := rest.find(b"\r\n\r\n")) < 0:
                    if not (more := stream.read(1 << 16)):
                        return
                    rest += more
                fields = dict(line.split(": ", 1) for line in rest[:end].decode().split("\r\n")[1:])
                parts, missing = [rest], end + 4 + int(fields["Content-Length"]) + 4 - len(rest)
                while missing > 0:
                    parts.append(stream.read(min(missing, 1 << 20)))
                    if not parts[-1]:
                        raise ValueError(f"{path} ends within a record")
                    missing -= len(parts[-1])
                whole = b"".join(parts)
                until = end + 4 + int(fields["Content-Length"])
                yield fields, whole[end + 4:until]
                rest = whole[until + 4:]


def write_archives(pages: DataFrame, least_bytes: int = 100, folder: str | None = None, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Write every page as a record, an archive for each partition, to `folder` (by default a
    new one in the cluster's shared folder).  Returns folder, name and records of each archive.

    Of pages with equal contents of `least_bytes` or more, the one with the smallest id is the
    response.  A null html is an empty content; a null url leaves out the field."""
    spark = pages.sparkSession
    folder = folder or job_dir(spark, "archives")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    first = stored(first_pages(rows.select("page_id", "digest", F.octet_length("payload").alias("bytes")), least_bytes), "first_pages")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (record(row.as_py(), date) for batch in batches for row in batch.to_struct_array())
        if (one := next(found, None)) is None:
            return
        name = f"{attempt_name('pages')}.warc.zst"
        with create(folder, name) as out:
            n = write_archive(out, chain([one], found))
        yield pa.RecordBatch.from_arrays([pa.array([folder]), pa.array([name]), pa.array([n], pa.int64())], names=["folder", "name", "records"])

    return stored(map_batches(rows.join(first, "digest", "left"), write, "folder string, name string, records bigint"), "archive_names")


def read_archives(archives: DataFrame) -> DataFrame:
    """The archived pages: page_id, url, record_type, refers_to, payload (null for revisits),
    payload_bytes and payload_digest, which for responses are taken from the payload itself."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (row for batch in batches for row in batch.to_pylist()):
            with local_path(archive["folder"], archive["name"]) as path:
                rows, size = [], 0
                for fields, block in read_archive(path):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    full = fields["WARC-Type"] == "response"
                    rows.append({
                        "page_id": _page_id(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
                        "refers_to": _page_id(fields.get("WARC-Refers-To")), "payload": payload if full else None,
                        "payload_bytes": len(payload) if full else int(re.search(rb"Content-Length: (\d+)", http)[1]),
                        "payload_digest": hashlib.sha256(payload).hexdigest() if full else fields["WARC-Payload-Digest"].removeprefix("sha256:")})
                    size += len(payload)
                    if size > 1 << 23:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    spread = archives.repartition(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")), "name")
    return map_batches(spread, read, "page_id bigint, url string, record_type string, refers_to bigint, payload binary, payload_bytes bigint, payload_digest string")
