"""Zstandard-compressed WARC archives of web pages.

An archive starts with a skippable frame that holds a dictionary; after it,
every record is a frame of its own, so records can be read one by one. Pages
whose payload was stored before become revisit records without a body.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from uuid import uuid4

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm.spread import with_groups
from lapse.session import run_dir
from lapse.sources.tables import read_table

#: Magic number of the frame that holds the dictionary, as in the WARC convention for Zstandard.
DICTIONARY_FRAME = 0x184D2A5D
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
#: Payloads shorter than this are stored again each time.
SHORTEST_SHARED = 100
#: Bytes after which an archive is closed and the next one begun.
ARCHIVE_BYTES = 8 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def train_dictionary(pages: DataFrame, column: str = "html", rows: int = 400, longest: int = 8192, size: int = 32768) -> bytes:
    """A compression dictionary from the starts of about ``rows`` pages; empty if they are too few."""
    share = min(1.0, rows / max(1, pages.count()))
    picked = pages.where(F.pmod(F.xxhash64(column), F.lit(1_000_000)) < int(share * 1_000_000)).select(F.substring(column, 1, longest)).limit(2 * rows)
    samples = [r[0].encode() for r in picked.collect() if r[0]]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record: an HTTP response, or a revisit that names the response with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in headers.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def archive(pages: DataFrame, dictionary: bytes = b"") -> DataFrame:
    """Archives (path, content) with a record for each row of ``pages`` (page_id, url, html).

    A null html is an empty payload. Of pages with equal payloads of at least
    ``SHORTEST_SHARED`` bytes, the one with the smallest id is a response, and
    the others are revisits of it; so are rows that repeat its id.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = pages.where(F.octet_length("payload") >= SHORTEST_SHARED).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    marked = with_groups(pages, shared.where("n > 1"), "digest").withColumn("refers_to", F.when(F.col("first") != F.coalesce("page_id", F.lit(-1)), F.col("first")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=held)
        opening = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary if dictionary else b""
        frames, size = [], 0
        for batch in batches:
            for page_id, url, body, digest, refers_to in zip(*(batch[c] for c in ("page_id", "url", "payload", "digest", "refers_to")), strict=True):
                frames.append(compressor.compress(record(None if pd.isna(page_id) else int(page_id), url, body, digest, None if pd.isna(refers_to) else int(refers_to))))
                size += len(frames[-1])
                if size >= ARCHIVE_BYTES:
                    yield pd.DataFrame({"path": [f"{uuid4().hex}.warc.zst"], "content": [opening + b"".join(frames)]})
                    frames, size = [], 0
        if frames:
            yield pd.DataFrame({"path": [f"{uuid4().hex}.warc.zst"], "content": [opening + b"".join(frames)]})

    return marked.select("page_id", "url", "payload", "digest", "refers_to").mapInPandas(write, "path string, content binary")


def frames(content: bytes) -> Iterator[bytes]:
    """The decompressed frames of an archive, with the dictionary that it starts with, if any."""
    view, at, held = memoryview(content), 0, None
    if len(view) >= 8 and struct.unpack("<I", view[:4])[0] == DICTIONARY_FRAME:
        at = 8 + struct.unpack("<I", view[4:8])[0]
        if at > len(view):
            raise ValueError("the dictionary frame is cut off")
        found = bytes(view[8:at])
        held = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(found) if found[:4] == ZSTD_MAGIC else found)
    decompressor = zstandard.ZstdDecompressor(dict_data=held)
    while at < len(view):
        frame, out = decompressor.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the last frame is cut off")
            part = view[at : at + 65536]
            out.append(frame.decompress(part))
            at += len(part)
        at -= len(frame.unused_data)
        yield b"".join(out)


def _headers(part: bytes, start: str) -> dict[str, str]:
    first, *lines = part.decode("utf-8").split("\r\n")
    if not first.startswith(start):
        raise ValueError(f"a header starts with {first[:20]!r}, not {start}")
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse(data: bytes) -> dict:
    """The fields of one record. Raises ValueError if headers, lengths or the digest are wrong."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = _headers(head, "WARC/1.")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - warc.keys()
    if missing:
        raise ValueError(f"missing headers: {', '.join(sorted(missing))}")
    if len(rest) != int(warc["content-length"]) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError(f"the block has {len(rest) - 4} bytes, not {warc['content-length']}")
    head, _, payload = rest[:-4].partition(b"\r\n\r\n")
    http, digest = _headers(head, "HTTP/"), warc.get("warc-payload-digest", "").removeprefix("sha256:")
    if warc["warc-type"] == "response":
        if len(payload) != int(http["content-length"]):
            raise ValueError(f"the payload has {len(payload)} bytes, not {http['content-length']}")
        if hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError("the payload does not have its digest")
    return {
        "page_id": _page(warc["warc-record-id"]), "url": warc.get("warc-target-uri"), "record_type": warc["warc-type"], "payload": payload,
        "payload_bytes": int(http["content-length"]), "payload_digest": digest, "refers_to": _page(warc.get("warc-refers-to")), "error": None,
    }


RECORD = "path string, page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long, error string"


def read_archives(files: DataFrame) -> DataFrame:
    """The records of archives (path, content), such as ``spark.read.format("binaryFile")`` gives.

    A record that is damaged has null fields and an ``error``. Where a frame
    can't be decompressed, the rest of its archive is one such row.
    """
    columns = [c.split()[0] for c in RECORD.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path, content in (row for b in batches for row in zip(b["path"], b["content"], strict=True)):
            rows = []
            try:
                for data in frames(content or b""):
                    try:
                        rows.append({"path": path} | parse(data))
                    except (ValueError, KeyError) as error:
                        rows.append({"path": path, "error": str(error)})
                    if len(rows) == 256:
                        yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})
                        rows = []
            except (ValueError, zstandard.ZstdError) as error:
                rows.append({"path": path, "error": str(error)})
            yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})

    return files.select("path", "content").mapInPandas(read, RECORD)


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to archives in the working folder and read them back."""
    pages, folder = read_table(spark, sf_dir, "pages"), run_dir(spark, "warc")
    archive(pages, train_dictionary(pages)).write.parquet(folder)
    return read_archives(spark.read.parquet(folder)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "error")
