"""Web archive files (WARC 1.1) with an index table, and indexed reads of selected records.

Every record is a gzip member of its own, so any of them can be read alone.
Writing yields the index: one row per record with its file, offset, length,
URL and payload digest.  Reading starts from index rows: they are sorted by
file and offset, neighbouring byte ranges are fetched together, and only the
selected records are unpacked.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F, types as T

from strata.llm.storage import dealt_by_size, materialise, open_folder
from strata.operators.joins import broadcast_if_bounded
from strata.session import run_root

_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLOCK_END = b"\r\n\r\n"


def _record_id(key: object, mark: str) -> str:
    return f"<urn:x-page:{'' if key is None else key}:{mark}>"


def _page_of(record_id: str) -> str | None:
    return record_id.split(":")[2] or None


def pack_record(key: object, url: str | None, payload: bytes, digest: str, date: str,
                refers_to: tuple[object] | None, canonical: bool) -> bytes:
    """One gzip member: a response with the payload, or a revisit that names the page holding it."""
    block = _HTTP.encode() + (b"" if refers_to else payload)
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": _record_id(key, digest if canonical else uuid.uuid4().hex),
        "WARC-Date": date,
        "WARC-Target-URI": url and url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Refers-To": refers_to and _record_id(refers_to[0], digest),
        "WARC-Profile": refers_to and _PROFILE,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "X-Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + _BLOCK_END) + packer.flush()


def unpack_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """(header fields, payload) of one gzip member; raises if the payload does not match its digest."""
    record = zlib.decompress(member, 31)
    head, _, rest = record.partition(_BLOCK_END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[:int(fields["Content-Length"])].partition(_BLOCK_END)[2]
    if fields["WARC-Type"] == "response" and \
            fields["WARC-Payload-Digest"] != f"sha256:{hashlib.sha256(payload).hexdigest()}":
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return fields, payload


def _writer(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = open_folder(folder)
        # Another attempt of the task writes another file; the index names the one that counted.
        name = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        at = 0
        with files.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                offsets, lengths = [], []
                for key, url, payload, digest, shared, first, is_first in zip(*(c for c in batch.columns)):
                    refers = (first.as_py(),) if shared.as_py() and not is_first.as_py() else None
                    member = pack_record(key.as_py(), url.as_py(), payload.as_py(), digest.as_py(), date,
                                         refers, bool(is_first.as_py()))
                    out.write(member)
                    offsets.append(at)
                    lengths.append(len(member))
                    at += len(member)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), batch.column(3), pa.array([name] * len(offsets), pa.string()),
                     pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                    names=["key", "url", "digest", "file", "offset", "length"])
    return run


def write_archive(pages: DataFrame, key: str = "page_id", url: str = "url", payload: str = "html",
                  tie: tuple[str, ...] = (), least_shared: int = 100) -> tuple[DataFrame, str]:
    """Write one record per row; return the index (key, url, digest, file, offset, length) and the folder.

    Of rows with equal payloads of at least ``least_shared`` bytes, the one with
    the smallest key holds the payload and the others revisit it.  ``tie``
    names columns that tell repeated rows apart (for stored tables, the file
    and the row in it); without them, rows that repeat the smallest key all
    hold the payload.  A NULL payload is empty, a NULL url is left out, and a
    NULL key counts as the largest.
    """
    spark = pages.sparkSession
    folder = run_root(spark, "archive")
    files, base = open_folder(folder)
    files.create_dir(base)
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    place = F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), *[F.col(c) for c in tie])
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), body.alias("payload"),
                        F.sha2(body, 256).alias("digest"), place.alias("place"))
    firsts = materialise(
        rows.where(F.length("payload") >= least_shared).groupBy("digest")
        .agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
        .select("digest", "first"), "archive-shared")
    marked = rows.join(broadcast_if_bounded(firsts), "digest", "left").select(
        "key", "url", "payload", "digest", F.col("first").isNotNull().alias("shared"),
        F.col("first.key").alias("first_key"), (F.col("place") == F.col("first")).alias("is_first"))
    schema = T.StructType([
        T.StructField("key", pages.schema[key].dataType), T.StructField("url", T.StringType()),
        T.StructField("digest", T.StringType()), T.StructField("file", T.StringType()),
        T.StructField("offset", T.LongType()), T.StructField("length", T.LongType())])
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return materialise(marked.mapInArrow(_writer(folder, date), schema), "archive-index"), folder


def coalesced(ranges: Iterator[tuple[str, int, int]], gap: int, most: int) -> Iterator[list[tuple[str, int, int]]]:
    """Group sorted (file, offset, length) ranges that are worth one read."""
    run: list[tuple[str, int, int]] = []
    for item in ranges:
        if run and (item[0] != run[-1][0] or item[1] - run[-1][1] - run[-1][2] > gap
                    or item[1] + item[2] - run[0][1] > most):
            yield run
            run = []
        run.append(item)
    if run:
        yield run


def _reader(folder: str, gap: int, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = open_folder(folder)
        ranges = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        opened, source = None, None
        for group in coalesced(ranges, gap, most):
            name, begin, _ = group[0]
            if name != opened:
                source, opened = files.open_input_file(f"{base}/{name}"), name
            data = source.read_at(group[-1][1] + group[-1][2] - begin, begin)
            found = [unpack_record(data[at - begin:at - begin + n]) for _, at, n in group]
            heads = [h for h, _ in found]
            yield pa.RecordBatch.from_arrays([
                pa.array([_page_of(h["WARC-Record-ID"]) for h in heads], pa.string()),
                pa.array([h.get("WARC-Target-URI") for h in heads], pa.string()),
                pa.array([h["WARC-Type"] for h in heads], pa.string()),
                pa.array([h["WARC-Payload-Digest"].partition(":")[2] for h in heads], pa.string()),
                pa.array([int(h["X-Payload-Length"]) for h in heads], pa.int64()),
                pa.array([_page_of(h["WARC-Refers-To"]) if "WARC-Refers-To" in h else None for h in heads], pa.string()),
                pa.array([p if h["WARC-Type"] == "response" else None for h, p in found], pa.binary()),
            ], names=["key", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"])
    return run


def read_archive(index: DataFrame, folder: str, gap: int = 64 << 10, most: int = 4 << 20) -> DataFrame:
    """The records that ``index`` rows select: header values and, for responses, the payload.

    Ranges at most ``gap`` bytes apart are read together, up to ``most`` bytes
    at once.  ``key`` and ``refers_to`` are strings, as the archive holds them.
    """
    schema = ("key string, url string, record_type string, payload_digest string, payload_bytes bigint, "
              "refers_to string, payload binary")
    return (dealt_by_size(index.select("file", "offset", "length"), "length", ["file", "offset"], most=16 << 20)
            .mapInArrow(_reader(folder, gap, most), schema))
