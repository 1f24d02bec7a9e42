"""Read and write standard ``.warc.gz`` web archives, where each record is a separate gzip member.

Tasks stream the files through PyArrow, so a folder may be on any file system that both PyArrow and
Spark can access, and a task keeps only a few records in memory at a time.
"""

import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    lag,
    length,
    lit,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tillcast.llm.frames import to_utf8_bytes, text_or_empty, materialise
from tillcast.operators.keyed import spread
from tillcast.sources.folders import STRICT_READ_OPTIONS, Folder, literal_path

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 31
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 8_192
_BUFFER_BYTES = 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "file": "string",
        "offset": "int64",
        "length": "int64",
        "sha256": "binary",
        "head": "binary",
        "body": "binary",
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: str,
    file_bytes: int = 1 << 30,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write pages as resource records to a new folder; return the ``records`` count per ``file``.

    ``captured_at`` is a timestamp like ``2025-01-31T12:00:00Z``. Files roll over once they reach
    ``file_bytes``. No shuffle is needed. Each partition is sorted by record hash, and a file is
    renamed to its final name only when complete, so task retries are idempotent.

    A null page gets an empty body, and a null URL omits the header. Whitespace in a URL is escaped.
    Duplicate rows are all written and share one record ID. Other columns are ignored, and empty
    input produces an empty folder.
    """
    target = Folder(pages.sparkSession, folder)
    if target.count("*"):
        raise FileExistsError(f"{folder} is not empty")
    uri = target.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_filesystem(uri)
        rows = chain.from_iterable(zip(*batch.columns) for batch in batches)
        for file_index, (partition_id, first_record) in zip(count(), rows):
            name = f"{partition_id.as_py():05d}-{file_index:05d}.warc.gz"
            temp_path = f"{path}/.{uuid4()}"
            with fs.open_output_stream(temp_path, buffer_size=_BUFFER_BYTES) as file:
                for record_count, record in enumerate(
                    chain([first_record], (row[1] for row in rows)), 1
                ):
                    file.write(gzip.compress(record.as_py(), compresslevel=1, mtime=0))
                    if file.tell() >= file_bytes:
                        break
            fs.move(temp_path, f"{path}/{name}")
            yield pa.record_batch({"file": [name], "records": [record_count]})

    fs, path = resolve_filesystem(uri)
    fs.create_dir(path)
    manifest = (
        pages.select(
            _build_record(captured_at, id_col, url_col, html_col).alias("record")
        )
        .sortWithinPartitions(xxhash64("record"))
        .select(spark_partition_id(), "record")
        .mapInArrow(write_partition, "file string, records long")
    )
    return materialise(manifest, "archive-files")


def read_archive(
    spark: SparkSession,
    folder: str,
    with_bodies: bool = True,
    part_bytes: int = 2 << 30,
) -> DataFrame:
    """Read the records of a folder's ``.warc.gz`` files as rows that cover every stored byte.

    Returns ``file``, ``offset``, ``length`` and ``sha256`` of the stored bytes, ``is_readable``,
    and the record's ``record_id``, ``url`` and ``body``. Corrupt bytes up to the next valid record
    become one unreadable row, so later records are still read. Without bodies, a record of any size
    is read in a few megabytes of memory.

    A file larger than ``part_bytes`` is split across tasks, at the cost of an extra pass to find
    record boundaries. The split size does not affect the result.
    """
    uri = Folder(spark, folder).uri

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, file, start, end in _open_splits(uri, batches):
            yield from _batch_records(
                name, iter_records(file, start, end, with_bodies), with_bodies
            )

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", **STRICT_READ_OPTIONS
    )
    files = reader.load(literal_path(uri)).selectExpr(
        "substring_index(path, '/', -1) AS file", "0L AS start", "length AS end"
    )
    schema = (
        "file string, offset long, length long, sha256 binary, head binary, body binary"
    )
    return (
        _split_files(files, uri, part_bytes)
        .mapInArrow(read_splits, schema)
        .select(
            *("file", "offset", "length", "sha256"),
            col("head").isNotNull().alias("is_readable"),
            _extract_header("WARC-Record-ID").alias("record_id"),
            _extract_header("WARC-Target-URI").alias("url"),
            *(["body"] if with_bodies else []),
        )
    )


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a fully qualified Hadoop path."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))


def iter_records(
    file: BinaryIO, offset: int, limit: int, whole: bool
) -> Iterator[tuple[int, int, bytes, bytes | None]]:
    """Yield the offset, length, digest and content (None if corrupt) of each record in a range."""
    while offset < limit:
        record = _decompress_record(file, offset, whole)
        end, content = record or (
            _find_next_valid_offset(file, offset + 1, limit),
            None,
        )
        digest = hashlib.sha256()
        file.seek(offset)
        for start in range(offset, end, _BUFFER_BYTES):
            digest.update(file.read(min(_BUFFER_BYTES, end - start)))
        yield offset, end - offset, digest.digest(), content
        offset = end


def _split_files(files: DataFrame, uri: str, part_bytes: int) -> DataFrame:
    """Return ``file``, ``start`` and ``end`` ranges, splitting large files at record boundaries."""
    is_large = col("end") > part_bytes
    if files.filter(is_large).isEmpty():
        return files

    def align_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, file, start, end in _open_splits(uri, batches):
            aligned_end = _find_record_boundary(file, start, end)
            yield pa.record_batch(
                {"file": [name], "start": [start], "end": [aligned_end]}
            )

    starts = explode(sequence("start", col("end") - 1, lit(part_bytes))).alias("start")
    byte_ranges = files.filter(is_large).select("file", starts)
    byte_ranges = spread(
        byte_ranges.withColumn("end", col("start") + part_bytes), ["file", "start"]
    )
    # A range that starts mid-record may mistake a nested archive for top-level records. The range
    # containing the outer record's start then has a later end, which the running maximum picks.
    offset_window = Window.partitionBy("file").orderBy("start")
    splits = (
        byte_ranges.mapInArrow(align_splits, "file string, start long, end long")
        .withColumn("end", F.max("end").over(offset_window))
        .withColumn("start", lag("end", default=0).over(offset_window))
        .filter("start < end")
    )
    return files.filter(~is_large).union(
        spread(materialise(splits, "archive-parts"), ["file", "start"])
    )


def _open_splits(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the file name, open file, start offset and end offset of each split."""
    fs, path = resolve_filesystem(uri)
    for batch in batches:
        for name, start, end in zip(*batch.to_pydict().values()):
            with io.BufferedReader(
                fs.open_input_file(f"{path}/{name}"), _BUFFER_BYTES
            ) as file:
                yield name, file, start, end


def _find_record_boundary(file: BinaryIO, start: int, end: int) -> int:
    """Find the next valid offset after the records starting in a range, or 0 if there are none."""
    size = file.seek(0, io.SEEK_END)
    if end >= size:
        return size
    if (offset := _find_next_valid_offset(file, start, end)) >= end:
        return 0
    while offset < end:
        offset, _ = _decompress_record(file, offset) or (
            _find_next_valid_offset(file, offset + 1, size),
            None,
        )
    return _find_next_valid_offset(file, offset, size)


def _decompress_record(
    file: BinaryIO, offset: int, whole: bool = False
) -> tuple[int, bytes] | None:
    """Return the end offset and content of the record at ``offset``, or None if it is invalid.

    Large content is truncated unless ``whole`` is set.
    """
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    content = bytearray()
    file.seek(offset)
    try:
        while not decompressor.eof and (block := file.read(_READ_BYTES)):
            decompressed = decompressor.decompress(block)
            if whole or len(content) < _BUFFER_BYTES:
                content += decompressed
    except zlib.error:
        return None
    if decompressor.eof and content.startswith(b"WARC/"):
        return file.tell() - len(decompressor.unused_data), bytes(content)
    return None


def _find_next_valid_offset(file: BinaryIO, offset: int, limit: int) -> int:
    for start in range(offset, limit, _READ_BYTES):
        file.seek(start)
        block = file.read(_READ_BYTES + len(_GZIP_MAGIC) - 1)
        magic_index = -1
        while (magic_index := block.find(_GZIP_MAGIC, magic_index + 1)) >= 0:
            if _decompress_record(file, start + magic_index):
                return start + magic_index
    return limit


def _batch_records(
    name: str, records: Iterator[tuple], with_bodies: bool
) -> Iterator[pa.RecordBatch]:
    while True:
        rows, batch_bytes = [], 0
        for *metadata, content in records:
            header, _, rest = (content or b"").partition(_BLANK_LINE)
            body = rest.removesuffix(_BLANK_LINE) if content and with_bodies else None
            rows.append((name, *metadata, header or None, body))
            if (
                batch_bytes := batch_bytes + len(header) + len(body or b"")
            ) >= _BUFFER_BYTES:
                break
        if not rows:
            return
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_RECORD_SCHEMA)


def _build_record(captured_at: str, id_col: str, url_col: str, html_col: str) -> Column:
    body = to_utf8_bytes(html_col)
    id_hash = md5(
        concat_ws(" ", text_or_empty(id_col), text_or_empty(url_col), lit(captured_at))
    )
    uuid = regexp_replace(
        id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    url = regexp_replace(col(url_col).cast("string"), r"\s", "%20")
    header = concat_ws(
        "\r\n",
        lit(f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Date: {captured_at}"),
        concat(lit("WARC-Record-ID: <urn:uuid:"), uuid, lit(">")),
        concat(lit("WARC-Target-URI: "), url),
        lit("Content-Type: text/html; charset=utf-8"),
        concat(lit("Content-Length: "), length(body).cast("string")),
    )
    return concat(header.cast("binary"), lit(_BLANK_LINE), body, lit(_BLANK_LINE))


def _extract_header(name: str) -> Column:
    value = regexp_extract(
        col("head").cast("string"), rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1
    )
    return nullif(value, lit(""))
