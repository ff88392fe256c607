"""Web archives in seekable Zstandard bundles.

Each task writes WARC records into bundle files.  Records share frames that can be
decompressed on their own, and a seek table at the end of the file says where each frame
lies.  An index maps every record to its bundle, its frame and its place in the frame, so
that one record costs one seek and one small frame.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkframe.sources.store import write_scratch

FRAME_BYTES, BUNDLE_BYTES = 2**18, 2**26
MOST_TASKS = 20_000  # that read archives; each reads several bundles if there are more
# The seek table is a skippable frame: entries of two sizes, then a footer.
SKIPPABLE, SEEK_MAGIC = 0x184D2A5E, 0x8F92EAB1
ENTRY, FOOTER = struct.Struct("<II"), struct.Struct("<IBI")
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, bundle string, frame int, offset long, length long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
_ID = re.compile(r"<urn:page:(\d+|-\d+|none)>")


def page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def page_of(urn: str | None) -> int | None:
    found = _ID.fullmatch(urn or "")
    return int(found[1]) if found and found[1] != "none" else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if it refers to another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": page_urn(page_id), "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"), "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else page_urn(refers_to), "WARC-Profile": None if refers_to is None else REVISIT,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parsed_record(record: bytes) -> tuple:
    """The fields of ``RECORDS``; a response whose payload does not match its digest is an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest, page_id = fields["WARC-Payload-Digest"].removeprefix("sha1:"), page_of(fields["WARC-Record-ID"])
    if fields["WARC-Type"] == "response" and payload_digest(payload) != digest:
        raise ValueError(f"the archived payload of page {page_id} is damaged")
    stored = payload if fields["WARC-Type"] == "response" else None
    return page_id, fields.get("WARC-Target-URI"), fields["WARC-Type"], page_of(fields.get("WARC-Refers-To")), digest, length, stored


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def arrow_uri(folder: str) -> str:
    """A folder's address as Arrow writes it; Spark uses other names for some stores."""
    folder = re.sub(r"^file:/+", "file:///", re.sub(r"^s3[an]:", "s3:", folder))
    return re.sub(r"^wasbs?://([^@/]+)@([^./]+)\.blob\.", r"abfss://\1@\2.dfs.", folder)


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(arrow_uri(folder))


class BundleWriter:
    """One bundle file; ``add`` returns a record's frame and its offset there."""

    def __init__(self, folder: str):
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        system, path = _file_system(folder)
        system.create_dir(path, recursive=True)
        self._file = system.open_output_stream(f"{path}/{self.name}", compression=None)
        self._entries, self._frame, self._compressor = [], bytearray(), zstandard.ZstdCompressor(level=3)
        self.size = 0

    def add(self, record: bytes) -> tuple[int, int]:
        if self._frame and len(self._frame) + len(record) > FRAME_BYTES:
            self._end_frame()
        place = len(self._entries), len(self._frame)
        self._frame += record
        return place

    def _end_frame(self) -> None:
        packed = self._compressor.compress(bytes(self._frame))
        self._file.write(packed)
        self._entries.append((len(packed), len(self._frame)))
        self.size += len(packed)
        self._frame = bytearray()

    def close(self) -> None:
        if self._frame:
            self._end_frame()
        table = b"".join(ENTRY.pack(*entry) for entry in self._entries) + FOOTER.pack(len(self._entries), 0, SEEK_MAGIC)
        self._file.write(ENTRY.pack(SKIPPABLE, len(table)) + table)
        self._file.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, folder: str, name: str):
        system, path = _file_system(folder)
        self._file = system.open_input_file(f"{path}/{name}")
        size = self._file.size()
        frames, _, magic = FOOTER.unpack(self._file.read_at(FOOTER.size, size - FOOTER.size))
        if magic != SEEK_MAGIC:
            raise ValueError(f"{name} has no seek table")
        table = self._file.read_at(frames * ENTRY.size, size - FOOTER.size - frames * ENTRY.size)
        self._entries, self._starts = list(ENTRY.iter_unpack(table)), [0]
        for packed, _ in self._entries:
            self._starts.append(self._starts[-1] + packed)

    def frame(self, number: int) -> bytes:
        packed, size = self._entries[number]
        return zstandard.ZstdDecompressor().decompress(self._file.read_at(packed, self._starts[number]), max_output_size=size)

    def close(self) -> None:
        self._file.close()


def _payload(html: str = "html") -> Column:
    return F.coalesce(F.col(html).cast("string"), F.lit("")).cast("binary")


def write_archives(pages: DataFrame, folder: str, date: str, revisit_bytes: int = 0) -> DataFrame:
    """Writes a WARC record for every row of ``pages`` (page_id, url, html) and returns the stored index.

    The payload is the html in UTF-8, empty for NULL.  Of pages with equal payloads of
    at least ``revisit_bytes``, the one with the largest page_id is stored, and the others
    refer to it.  A page without an id is always stored, and repeated rows get a record
    each.  ``folder`` must be open to all executors.  A failed task may leave a bundle
    that the index does not name.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), _payload().alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    large = rows.where(F.length("payload") >= revisit_bytes).select("page_id", "digest")
    stored = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("least < refers_to")
    revisits = large.join(stored, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle = None
        for batch in batches:
            found = []
            refers = batch["refers_to"].astype(object).where(batch["refers_to"].notna(), None)
            ids = batch["page_id"].astype(object).where(batch["page_id"].notna(), None)
            for page_id, url, payload, digest, other in zip(ids, batch["url"], batch["payload"], batch["digest"], refers):
                bundle = bundle or BundleWriter(folder)
                packed = base64.b32encode(bytes.fromhex(digest)).decode()
                record = warc_record(None if page_id is None else int(page_id), url, payload, packed, None if other is None else int(other), date)
                found.append((page_id, bundle.name, *bundle.add(record), len(record)))
                if bundle.size > BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            yield pd.DataFrame(found, columns=["page_id", "bundle", "frame", "offset", "length"]).astype({"page_id": "Int64"})
        if bundle:
            bundle.close()

    return write_scratch(rows.join(revisits, ["page_id", "digest"], "left").mapInPandas(write, INDEX))


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` (all of it, or chosen rows) points to, with the columns of ``RECORDS``.

    Only the frames that hold them are read.  A revisit has the digest and the length
    of the payload it refers to, but not the payload.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader, name, number, frame = None, None, None, b""
        for batch in batches:
            found, size = [], 0
            for bundle, wanted, offset, length in zip(batch["bundle"], batch["frame"], batch["offset"], batch["length"]):
                if bundle != name:
                    if reader:
                        reader.close()
                    reader, name, number = BundleReader(folder, bundle), bundle, None
                if wanted != number:
                    number, frame = wanted, reader.frame(wanted)
                found.append(parsed_record(frame[offset : offset + length]))
                size += length
                if size > BUNDLE_BYTES // 4:
                    yield _records(found)
                    found, size = [], 0
            yield _records(found)
        if reader:
            reader.close()

    # The index is small next to the bundles, so its size must not decide how many tasks read them.
    bundles = index.select("bundle").distinct().count()
    tasks = min(max(bundles, 1), MOST_TASKS)
    ordered = index.select("bundle", "frame", "offset", "length").repartition(tasks, "bundle").sortWithinPartitions("bundle", "frame", "offset")
    return ordered.mapInPandas(read, RECORDS)


def _records(found: list[tuple]) -> pd.DataFrame:
    names = [field.split()[0] for field in RECORDS.split(", ")]
    return pd.DataFrame(found, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
