"""Web archives: writing pages as WARC records and reading them back safely.

Reading does not trust the magic line, which a payload may hold too. Every
place with the magic is a candidate record that names its successor through its
content length; following the successors from the start of the archive, by
pointer jumping, reaches the true records and no others.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm.staging import stage_table

MAGIC = b"WARC/1.1\r\n"
GAP = "\r\n\r\n"
GZIPPED = b"\x1f\x8b"
#: Equal payloads of at least so many bytes are stored once.
LEAST_SHARED_BYTES = 100
ARCHIVE_BYTES = 16 << 20

FIELD = re.compile(rb"([^:\r\n]+): ?([^\r\n]*)\r\n")


def _one_line(c) -> Column:
    """Header values may not hold line breaks; these are percent-encoded."""
    return F.replace(F.replace(F.coalesce(c, F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def write_archives(pages: DataFrame, folder: str, fetched_at: str = "1970-01-01T00:00:00Z", archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one record for each row of ``pages`` (``page_id, url, html``) to new gzipped archives in ``folder``.

    Of equal payloads of at least ``LEAST_SHARED_BYTES``, the row with the
    smallest id is stored in full and the others refer to it. A null html is an
    empty payload. Rows that repeat an id are one record each; those that repeat
    the smallest id are all stored in full, and so are those without an id,
    whose record id names no page.
    """
    body = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", body.alias("html"), F.sha2(body, 256).alias("digest"), F.octet_length(body).alias("bytes"))
    # Shared payloads only, as a written table: the join below may then split a digest with very many pages.
    shared = stage_table(
        keyed.where(F.col("bytes") >= LEAST_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n"),
        "shared-payloads",
    )
    revisits = F.col("first_id") != F.col("page_id")
    payload = F.when(revisits, F.lit("")).otherwise(F.col("html"))
    head = F.concat(
        F.lit(MAGIC.decode()),
        F.lit("WARC-Type: "), F.when(revisits, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {fetched_at}\r\nWARC-Target-URI: "), _one_line(F.col("url")),
        F.lit("\r\nContent-Type: text/html; charset=utf-8\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.lit("\r\nX-Payload-Length: "), F.col("bytes").cast("string"),
        F.when(revisits, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("first_id").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Length: "), F.octet_length(payload).cast("string"), F.lit(GAP),
    )
    total = keyed.agg(F.sum(F.col("bytes") + 500).alias("n")).first()["n"] or 0
    records = keyed.join(shared, "digest", "left").select(F.concat(head, payload).alias("record"))
    # Each record ends with two line breaks, which the text writer adds.
    records.repartition(total // archive_bytes + 1).write.option("lineSep", GAP).option("compression", "gzip").text(folder)


def candidate_links(archive: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Offsets at which a record may begin, and for each the offset after that record (-1: not a record)."""
    starts, ends, at = [], [], archive.find(MAGIC)
    while at >= 0:
        end, stop = -1, archive.find(GAP.encode(), at)
        if stop >= 0:
            length = dict(FIELD.findall(archive, at, stop + 2)).get(b"Content-Length", b"")
            if length.isdigit():
                end = stop + 4 + int(length) + 4
        starts.append(at)
        ends.append(end)
        at = archive.find(MAGIC, at + 1)
    return np.array(starts, np.int64), np.array(ends, np.int64)


def reachable_records(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which candidates the chain from offset 0 reaches, by pointer jumping.

    Each round marks what the marked candidates point at and doubles the reach
    of every pointer, so a chain of n records takes log2(n) rounds.
    """
    n = len(starts)
    if not n or starts[0] != 0:
        return np.zeros(n, bool)
    to = np.searchsorted(starts, ends)
    to = np.where((ends >= 0) & (to < n) & (np.append(starts, -1)[np.minimum(to, n)] == ends), to, n)
    to, marked = np.append(to, n), np.zeros(n + 1, bool)
    marked[0] = True
    while True:
        before = marked.sum()
        marked[to[marked]] = True
        to = to[to]
        if marked.sum() == before:
            return marked[:n]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            archive = content.as_buffer().to_pybytes()
            if archive.startswith(GZIPPED):
                archive = gzip.decompress(archive)
            starts, ends = candidate_links(archive)
            rows = []
            for at, end in zip(*(x[reachable_records(starts, ends)].tolist() for x in (starts, ends))):
                stop = archive.find(GAP.encode(), at)
                fields = {k.decode(): v.decode() for k, v in FIELD.findall(archive, at + len(MAGIC), stop + 2)}
                rows.append((fields, archive[stop + 4 : end - 4]))
            for i in range(0, len(rows), 2000):
                part = rows[i : i + 2000]
                yield pa.record_batch(
                    [pa.array([list(f.items()) for f, _ in part], pa.map_(pa.string(), pa.string())), pa.array([p for _, p in part], pa.binary())],
                    ["fields", "payload"],
                )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The verified records of all archives in ``folder``, gzipped or not, as ``(fields, payload)``.

    One task reads an archive, so archives should stay far below 2 GB; the
    writer sees to that.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    return files.mapInArrow(_parse, "fields map<string,string>, payload binary")


def record_report(records: DataFrame) -> DataFrame:
    """Per record its page, the size and digest of the full payload, its type and the page it refers to.

    For records stored in full, both are taken from the payload that was read.
    """
    page = lambda name: F.regexp_extract(F.col("fields")[name], r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")
    full = F.col("fields")["WARC-Type"] == "response"
    return records.select(
        page("WARC-Record-ID").alias("page_id"),
        F.when(full, F.octet_length("payload")).otherwise(F.col("fields")["X-Payload-Length"].try_cast("bigint")).cast("bigint").alias("payload_bytes"),
        F.when(full, F.sha2("payload", 256)).otherwise(F.replace(F.col("fields")["WARC-Payload-Digest"], F.lit("sha256:"), F.lit(""))).alias("payload_digest"),
        F.col("fields")["WARC-Type"].alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
    )
