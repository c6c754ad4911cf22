"""Write web pages to WARC archives, and read archives of any size in parallel.

A task that starts mid-file cannot distinguish a real record from a payload that looks like one,
such as a nested archive, so the reader validates record boundaries first. Each task reports the
successor offset of every candidate record in its split, and pointer jumping finds the offsets
reachable from the start of the file. Each split is then read from its first verified offset.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import ascii_uppercase, digits, punctuation
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from landfall.llm.arrays import iter_utf8_bytes
from landfall.llm.frames import (
    required_group_count,
    one_per_id,
    ensure_parallelism,
    materialize,
    materialize_with_metric,
    sanitize_text,
)
from landfall.llm.warc_records import FileRange, encode_record
from landfall.operators.joins import lookup
from landfall.storage import Folder

_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_SMALLEST_SPLIT_BYTES = 64 << 10
_LARGEST_SPLIT_BYTES = 32 << 20
_RECORD_BATCH_BYTES = 8 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_header": pa.binary(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> None:
    """Write one record for each (page_id, url, html) into a new `folder`, one file per task.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the lowest page_id is
    written as a `response` and the others as `revisit` records that refer to it. The WARC-Page-ID
    field holds the id. Null html becomes empty, a null or empty url becomes `about:blank`, and
    invalid URL characters are percent-encoded. Payloads are never truncated. The input goes through
    `one_per_id`, extra columns are ignored, and an empty input produces an empty folder.

    Each file is written under a temporary name and renamed when complete, so task retries are
    idempotent. Executors write through Arrow, so the folder must be on a file system it supports.
    """
    target = Folder(pages.sparkSession, folder)
    if target.find("*"):
        raise FileExistsError(f"{target.path} is not empty")
    target.create()
    pages = ensure_parallelism(one_per_id(pages, "page_id")).select(
        "page_id",
        sanitize_text("url").alias("url"),
        sanitize_text("html").alias("html"),
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_file, folder=target.path, date=date, compress=compress
    )
    records = pages.join(_find_revisits(pages, min_revisit_bytes), "page_id", "left")
    records.mapInArrow(write_partition, "file string").write.format("noop").mode(
        "append"
    ).save()


def read_warc(
    spark: SparkSession, path: str, split_bytes: int | None = None, strict: bool = True
) -> DataFrame:
    """Read the WARC records at `path` as (file, offset, fields, http_header, payload).

    `fields` maps lowercase WARC field names to their values. The block of an HTTP record is split
    into header and payload; any other block is returned whole as the payload. Files must be
    uncompressed or have one gzip member per record. An empty folder or file yields no records.

    A corrupt record fails the read if `strict`; otherwise only the records before it in that file
    are returned. The default split size aims for several splits per core.
    """
    listing = spark.read.format("binaryFile").load(path).select("path", "length")
    total_bytes, max_file_bytes = (
        size or 0 for size in listing.agg(F.sum("length"), F.max("length")).first()
    )
    cores = spark.sparkContext.defaultParallelism
    if split_bytes is None:
        split_bytes = min(
            max(total_bytes // (4 * cores), _SMALLEST_SPLIT_BYTES), _LARGEST_SPLIT_BYTES
        )
    files = listing.where("length > 0").toDF("file", "length")
    num_partitions = max(
        min(required_group_count(total_bytes, split_bytes), cores),
        required_group_count(total_bytes, _LARGEST_SPLIT_BYTES),
    )

    def build_splits(starts: DataFrame) -> DataFrame:
        split_end = F.col("offset") - F.col("offset") % split_bytes + split_bytes
        ranges = starts.withColumn("stop", F.least(split_end, "length")).where(
            "offset < stop"
        )
        return ranges.repartition(num_partitions, "file", "offset")

    offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    links = build_splits(files.withColumn("offset", F.explode(offsets))).mapInArrow(
        _find_successors, "file string, offset bigint, successor bigint"
    )
    entry_offsets = _find_reachable_offsets(
        files.select("file", F.lit(0).cast("bigint").alias("offset")), links
    )
    return build_splits(entry_offsets.join(files, "file")).mapInArrow(
        partial(_read_records, strict=strict), from_arrow_schema(_RECORD_SCHEMA)
    )


def payload_digest(payload: Column) -> Column:
    """Return the Base32-encoded SHA-1 digest, as it appears after `sha1:` in WARC fields."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    base32_chunks = F.transform(
        hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")
    )
    return F.translate(
        F.array_join(base32_chunks, ""),
        digits + ascii_uppercase[:22],
        ascii_uppercase + "234567",
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return (page_id, refers_to) for each duplicate payload, shuffling digests, not payloads."""
    digests = materialize(
        pages.where(F.octet_length("html") >= min_bytes).select(
            "page_id", F.unhex(F.sha2("html", 256)).alias("digest")
        )
    )
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("copies")
    )
    duplicates = lookup(
        digests, materialize(originals.where("copies > 1")), ["digest"], "inner"
    )
    return materialize(
        duplicates.where("page_id <> refers_to").select("page_id", "refers_to")
    )


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, compress: bool
) -> Iterator[pa.RecordBatch]:
    records = (
        encode_record(*_build_page_record(payload, date, **page), compress)
        for batch in batches
        for page, payload in zip(
            batch.drop_columns("html").to_pylist(), iter_utf8_bytes(batch["html"])
        )
    )
    if (first_record := next(records, None)) is None:
        return
    task = TaskContext.get()
    name = f"part-{task.partitionId():05d}.warc{'.gz' if compress else ''}"
    file_system, path = FileSystem.from_uri(_to_arrow_uri(folder))
    temp_path = f"{path}/.{name}.{task.taskAttemptId()}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        file.writelines(chain([first_record], records))
    file_system.move(temp_path, f"{path}/{name}")
    yield pa.record_batch({"file": [name]})


def _build_page_record(
    payload: bytes, date: str, page_id: int, url: str, refers_to: int | None
) -> tuple[dict[str, str], bytes]:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()

    def make_record_id(page: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date} {page} {digest}').urn}>"

    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": str(page_id),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER % len(payload) + b"\r\n\r\n"
    if refers_to is None:
        return fields, http_header + payload
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(refers_to),
    }
    return fields, http_header


def _to_arrow_uri(path: str) -> str:
    """Convert a Hadoop path to an Arrow URI: map s3a/s3n to s3 and percent-encode the result."""
    return quote(re.sub(r"\As3[an]://", "s3://", path), safe=":/@")


def _open_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, FileRange]]:
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        file_system, path = FileSystem.from_uri(_to_arrow_uri(split["file"]))
        with file_system.open_input_file(path) as file:
            yield split, FileRange(file, split["offset"], split["stop"])


def _find_successors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow each candidate record's chain to the first offset past its split, if there is one.

    Links within a split are resolved locally, so Spark only has to follow one link per split.
    """
    for split, file_range in _open_splits(batches):
        pairs = [(offset, record.end) for offset, record in file_range.candidates()]
        offsets, successors = np.array(pairs, np.int64).reshape(-1, 2).T
        while (is_candidate := np.isin(successors, offsets)).any():
            successors[is_candidate] = successors[
                offsets.searchsorted(successors[is_candidate])
            ]
        exits_split = successors >= split["stop"]
        yield pa.record_batch(
            {
                "file": pa.repeat(split["file"], exits_split.sum()),
                "offset": offsets[exits_split],
                "successor": successors[exits_split],
            }
        )


def _find_reachable_offsets(starts: DataFrame, links: DataFrame) -> DataFrame:
    """Return each (file, offset) reachable from `starts`, doubling the jump on every iteration."""
    join_keys = ["file", "offset"]
    successor_columns = ["file", F.col("successor").alias("offset")]
    links = materialize(links)
    # Prune candidates: a split's first record must be a start offset or the target of a link.
    links = links.join(
        starts.union(links.select(*successor_columns)).distinct(),
        join_keys,
        "left_semi",
    )
    reachable = starts
    while True:
        links, start_link_count = materialize_with_metric(
            links, F.count_if(F.col("offset") == 0)
        )
        if not start_link_count:
            return reachable
        reachable = materialize(
            reachable.union(
                links.join(reachable, join_keys, "left_semi").select(*successor_columns)
            )
        )
        next_links = links.toDF("file", "successor", "farther")
        links = links.join(next_links, ["file", "successor"]).select(
            *join_keys, F.col("farther").alias("successor")
        )


def _read_records(
    batches: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for split, file_range in _open_splits(batches):
        file, offset = split["file"], split["offset"]
        while offset < split["stop"] and (record := file_range.record_at(offset)):
            fields = record.fields()
            http_header = None
            payload = record.block()
            if fields.get("content-type", "").lower().startswith("application/http"):
                http_header, _, payload = payload.partition(b"\r\n\r\n")
            rows.append((file, offset, fields, http_header, payload))
            offset = record.end
            batch_bytes = batch_bytes + len(record.header) + len(payload)
            if batch_bytes >= _RECORD_BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(_RECORD_SCHEMA))
                )
                rows, batch_bytes = [], 0
        if strict and offset < split["stop"]:
            raise ValueError(
                f"{file} is damaged: no WARC record begins at byte {offset}"
            )
    yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_RECORD_SCHEMA)))
