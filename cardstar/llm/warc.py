"""WARC archives: index first, then coalesced byte-range reads.

Writing gives one compressed archive for each task and an index row for each
record: file, offset, length, URL and digest.  A reader selects rows of the
index, sorts them, and fetches neighbouring records with one read.  Archives
lie in a shared folder that ``pyarrow.fs`` can open.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardstar.session import reliable_checkpoint, scratch_tables

INDEX = "page_id long, url string, file string, offset long, length long, payload_digest string"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
LARGEST_READ = 8 << 20
LARGEST_GAP = 64 << 10
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page: int, url: str, payload: bytes, first: int | None, date: str) -> tuple[bytes, str]:
    digest = payload_digest(payload)
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {date}",
        "WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"), f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if first is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode("utf-8", "surrogatepass") + block + b"\r\n\r\n", digest


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) and return the stored index.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with
    the smallest id is a response and the others revisit it.  A null html is an
    empty payload, a null url an empty one; rows without an id are left out,
    and rows that repeat an id are all written.  A task that runs again writes
    a new file; only files of the index count.
    """
    pages = pages.where("page_id is not null").select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, place = fs.FileSystem.from_uri(folder)
        store.create_dir(place, recursive=True)
        name, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for batch in batches:
                rows = []
                for page, url, html, first in zip(batch["page_id"], batch["url"], batch["html"], batch["first"]):
                    record, digest = _record(page, url, html.encode("utf-8", "surrogatepass"), None if pd.isna(first) else int(first), date)
                    packed = gzip.compress(record, 6)
                    out = out or store.open_output_stream(f"{place}/{name}", compression=None)
                    out.write(packed)
                    rows.append((page, url, name, offset, len(packed), digest))
                    offset += len(packed)
                yield pd.DataFrame(rows, columns=["page_id", "url", "file", "offset", "length", "payload_digest"])
        finally:
            if out:
                out.close()

    with scratch_tables(pages.sparkSession) as keep:
        digests = keep(pages.select("page_id", F.sha1(F.encode("html", "utf-8")).alias("digest"), F.octet_length("html").alias("bytes")))
        equal = digests.where(F.col("bytes") >= least_bytes)
        firsts = keep(equal.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
        revisits = keep(equal.join(firsts, "digest").where("page_id <> first").select("page_id", "first").distinct())
        return reliable_checkpoint(pages.join(revisits, "page_id", "left").select("page_id", "url", "html", "first").mapInPandas(write, INDEX))


def _parsed(record: bytes, page: int, url: str) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kind, first = fields["WARC-Type"], fields.get("WARC-Refers-To")
    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"page {page}: the stored payload does not match its digest")
    return page, url, kind, first and int(first[10:-1]), size, digest, payload if kind == "response" else None


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records of the selected ``index`` rows; ``payload`` is null for revisits.

    Each read covers neighbouring records up to 8 MB, across gaps of 64 KB at
    most.  A payload that does not match its digest stops the job.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, place = fs.FileSystem.from_uri(folder)
        for batch in batches:
            rows, start = list(batch.itertuples(index=False)), 0
            while start < len(rows):
                first, end = rows[start], start + 1
                while end < len(rows) and rows[end].file == first.file and (
                    rows[end].offset - rows[end - 1].offset - rows[end - 1].length <= LARGEST_GAP
                    and rows[end].offset + rows[end].length - first.offset <= LARGEST_READ
                ):
                    end += 1
                with store.open_input_file(f"{place}/{first.file}") as source:
                    source.seek(first.offset)
                    data = memoryview(source.read(rows[end - 1].offset + rows[end - 1].length - first.offset))
                found = [_parsed(gzip.decompress(data[r.offset - first.offset :][: r.length]), r.page_id, r.url) for r in rows[start:end]]
                frame = pd.DataFrame(found, columns=[c.split()[0] for c in RECORD.split(", ")])
                yield frame.astype({"refers_to": "Int64"})
                start = end

    return index.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInPandas(read, RECORD)
