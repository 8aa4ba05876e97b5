"""Write pages as WARC records, and find and read them again through a two-level capture index.

Pages are sorted by reversed-host URL key before they are written, so a stretch of keys is also
a stretch of one archive. The index has two levels: compressed blocks of captures, and a sparse
directory of each archive's blocks with their first captures. A lookup halves the list of
archives, the archive's directory and the block in turn until it has the capture, and then reads
a range of the archive.

All files lie in the given folder, which executors share. Each task writes under a name of its
own; the list of archives has only those of tasks that succeeded.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from operator import itemgetter
from urllib.parse import urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defecta.llm.common import written

# Payloads below this many bytes are always stored; longer repeats refer to the stored one.
MIN_REVISIT_BYTES = 1_000
BLOCK_CAPTURES = 256
BLOCK_BYTES = 8 << 20
RECORD_DATE = "2025-01-01T00:00:00Z"
ARCHIVES = "archive string, first_key string, first_page long, last_key string, last_page long, captures long"


def url_key(url: str | None) -> str:
    """The URL with its host reversed, as in ``org,example,www)/path?query``, in lower case."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:  # not a URL
        return (url or "").lower()
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)


def _record(page_id, url, payload: bytes, digest: str, refers_to) -> bytes:
    """One gzip member with one WARC record. A revisit has no payload."""
    uri = "".join(c if " " < c < "\x7f" else "".join(f"%{b:02X}" for b in c.encode("utf-8", "replace")) for c in url or "")
    kind = "response" if refers_to is None else "revisit"
    head = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {RECORD_DATE}",
            f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {len(payload)}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    body = http + (payload if refers_to is None else b"")
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return gzip.compress(("WARC/1.1\r\n" + "\r\n".join(head) + "\r\n\r\n").encode() + body + b"\r\n\r\n", 1, mtime=0)


def parse_record(data: bytes) -> dict:
    """Header fields of an uncompressed record by lower-case name, and its ``payload``."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    fields = {k.lower(): v for k, v in fields.items()}
    body = rest[:int(fields["content-length"])]
    return fields | {"payload": body.partition(b"\r\n\r\n")[2]}


def revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Pages whose payload is stored with a larger page_id: page_id, url, payload_digest and refers_to."""
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    keys = written(pages.filter(F.length(payload) >= min_bytes)
                   .select("page_id", "url", F.sha1(payload).alias("payload_digest")), "digests")
    stored = (keys.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
              .filter("n > 1").drop("n"))
    return written(keys.join(stored, "payload_digest").filter("page_id < refers_to").distinct(), "revisits")


def write_archives(pages: DataFrame, folder: str, partitions: int | None = None) -> DataFrame:
    """Write a record for every page and return the list of archives, one row for each.

    ``pages`` has page_id, url and html; other columns are ignored. A null url has an empty
    key, a null html an empty payload, and a null page_id reads as -1. Repeated rows give
    repeated records.

    What a revisit refers to comes to its page as a row of its own that sorts just before it, so
    that pages are shuffled once however many revisits there are.
    """
    key = F.pandas_udf(lambda urls: urls.map(url_key), "string")
    pages = pages.select(F.coalesce(F.col("page_id").cast("long"), F.lit(-1)).alias("page_id"), "url", "html")
    notes = revisits(pages).select("page_id", "url", F.lit(None).cast("string").alias("html"), "payload_digest", "refers_to")
    rows = notes.unionByName(pages, allowMissingColumns=True).withColumn("key", key(F.col("url")))
    parts = partitions or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _open(folder)
        name = uuid.uuid4().hex
        blocks, captures, offset, index_offset = [], [], 0, 0
        archive = index = page = last = None

        def close_block():
            nonlocal captures, index_offset
            packed = zlib.compress("\n".join(json.dumps(c) for c in captures).encode())
            index.write(packed)
            blocks.append((*captures[0][:2], index_offset, len(packed), captures[0][2], offset - captures[0][2]))
            index_offset += len(packed)
            captures = []

        total = 0
        for batch in batches:
            for row in batch.itertuples():
                if (row.key, row.page_id) != page:
                    page, stored = (row.key, row.page_id), {}
                if isinstance(row.refers_to, str):
                    stored[row.payload_digest] = int(row.refers_to)
                    continue
                if archive is None:
                    store.create_dir(root, recursive=True)
                    archive = store.open_output_stream(f"{root}/{name}.warc.gz", compression=None)
                    index = store.open_output_stream(f"{root}/{name}.cdx", compression=None)
                payload = (row.html or "").encode("utf-8", "replace")
                digest = hashlib.sha1(payload).hexdigest()
                record = _record(row.page_id, row.url, payload, digest, stored.get(digest))
                archive.write(record)
                captures.append((row.key, int(row.page_id), offset, len(record)))
                offset, last, total = offset + len(record), captures[-1], total + 1
                if len(captures) >= BLOCK_CAPTURES or offset - captures[0][2] >= BLOCK_BYTES:
                    close_block()
        if archive is not None:
            if captures:
                close_block()
            archive.close()
            index.close()
            with store.open_output_stream(f"{root}/{name}.dir", compression=None) as directory:
                directory.write(zlib.compress(json.dumps(blocks).encode()))
            yield pd.DataFrame([(name, *blocks[0][:2], *last[:2], total)], columns=[c.split()[0] for c in ARCHIVES.split(", ")])

    # A note sorts before its page, as its refers_to isn't null.
    ordered = rows.repartitionByRange(parts, "key", "page_id").sortWithinPartitions("key", "page_id", F.desc("refers_to"))
    columns = ["page_id", "url", "html", "payload_digest", F.col("refers_to").cast("string"), "key"]
    return written(ordered.select(*columns).mapInPandas(write, ARCHIVES), "archive-list")


class ArchiveReader:
    """Finds captures by halving: the list of archives, an archive's directory, then a block.

    ``archives`` holds the rows of the archive list. The last directory and block read are kept,
    with the block's stretch of its archive if ``whole_blocks``, for lookups in order.
    """

    def __init__(self, folder: str, archives: list[tuple], whole_blocks: bool = False):
        self.store, self.root = _open(folder)
        self.archives, self.whole_blocks = sorted(archives, key=lambda a: a[1:5]), whole_blocks
        self._directory, self._block = (None, []), (None, [], b"")

    def _read(self, name: str, offset: int | None = None, length: int = 0) -> bytes:
        with self.store.open_input_file(f"{self.root}/{name}") as file:
            return file.read() if offset is None else file.read_at(length, offset)

    def _blocks(self, archive: str) -> list:
        if self._directory[0] != archive:
            self._directory = archive, json.loads(zlib.decompress(self._read(f"{archive}.dir")))
        return self._directory[1]

    def _captures(self, archive: str, block: list) -> tuple[list, bytes]:
        _, _, index_offset, index_length, offset, length = block
        if self._block[0] != (archive, index_offset):
            lines = zlib.decompress(self._read(f"{archive}.cdx", index_offset, index_length)).splitlines()
            data = self._read(f"{archive}.warc.gz", offset, length) if self.whole_blocks else b""
            self._block = (archive, index_offset), [json.loads(x) for x in lines], data
        return self._block[1:]

    def find(self, key: str, page_id: int | None = None) -> Iterator[dict]:
        """Parsed records of a URL key, of one page if ``page_id`` is given."""
        place = itemgetter(0) if page_id is None else itemgetter(0, 1)
        wanted = key if page_id is None else (key, page_id)
        first = bisect.bisect_left(self.archives, wanted, key=lambda a: place(a[3:5]))
        for archive, *begin in self.archives[first:]:
            if place(begin) > wanted:
                return
            blocks = self._blocks(archive)
            # The capture may begin at the end of the last block that starts before it.
            for block in blocks[max(bisect.bisect_left(blocks, wanted, key=place) - 1, 0):]:
                if place(block) > wanted:
                    return
                captures, data = self._captures(archive, block)
                for capture in captures[bisect.bisect_left(captures, wanted, key=place):]:
                    if place(capture) != wanted:
                        return
                    _, _, at, length = capture
                    record = data[at - block[4]:at - block[4] + length] if data else self._read(f"{archive}.warc.gz", at, length)
                    yield parse_record(gzip.decompress(record))


def _archive_rows(archives: DataFrame) -> list[tuple]:
    """One row for each task that wrote, whatever the number of pages."""
    return [tuple(r) for r in archives.collect()]


def read_pages(wanted: DataFrame, archives: DataFrame, folder: str) -> DataFrame:
    """Look up pages (page_id, url) in the archives and read their records.

    Columns: page_id, url, payload_digest (as computed from stored payloads; as recorded for
    revisits), payload_bytes, record_type, refers_to and html (null for revisits). A payload
    that doesn't match its recorded digest, and a page without a record, raise an error. Pages
    are looked up in the order of their keys, so a task reads each block of the index once.
    Repeated rows are looked up once and give all their records.
    """
    columns = ["page_id", "url", "payload_digest", "payload_bytes", "record_type", "refers_to", "html"]
    rows = _archive_rows(archives)
    key = F.pandas_udf(lambda urls: urls.map(url_key), "string")
    keys = wanted.select(F.coalesce(F.col("page_id").cast("long"), F.lit(-1)).alias("page_id"), key(F.col("url")).alias("key"))
    parts = int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def read(batches):
        reader = ArchiveReader(folder, rows, whole_blocks=True)
        for batch in batches:
            found = []
            for page_id, key in zip(batch["page_id"], batch["key"]):
                records = list(reader.find(key, int(page_id)))
                if not records:
                    raise ValueError(f"page {page_id} has no record under {key}")
                for record in records:
                    digest, payload = record["warc-payload-digest"].removeprefix("sha1:"), record["payload"]
                    stored = record["warc-type"] == "response"
                    if stored and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"the record of page {page_id} doesn't match its digest")
                    found.append((page_id, record["warc-target-uri"], digest, int(record["x-payload-length"]),
                                  record["warc-type"], None if stored else int(record["warc-refers-to"][10:-1]),
                                  payload.decode() if stored else None))
            yield pd.DataFrame(found, columns=columns).astype({"refers_to": "Int64"})

    ordered = keys.distinct().repartitionByRange(parts, "key", "page_id").sortWithinPartitions("key", "page_id")
    return ordered.mapInPandas(read, "page_id long, url string, payload_digest string, payload_bytes long, "
                                     "record_type string, refers_to long, html string")


def look_up(archives: DataFrame, folder: str, url: str) -> list[dict]:
    """All captures of one URL, as parsed records."""
    return list(ArchiveReader(folder, _archive_rows(archives)).find(url_key(url)))
