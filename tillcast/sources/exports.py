"""Read CSV order exports from a folder or from the archive table that stores their raw bytes.

Both sources produce *parts*: rows with ``file_id``, ``file_name``, the file's ``header`` record, a
``text`` of complete records, and ``starts_file``, which flags the part that begins with the header.
A typical file is a single part and loads without a shuffle. A large file is split into many parts,
so that no task has to read the entire file or hold it in memory.
"""

import re
import uuid
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    decode,
    expr,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    substring_index,
    xxhash64,
)

from tillcast.functions import csv_text
from tillcast.functions.parsing import column_named, null_if_missing
from tillcast.operators.keyed import spread
from tillcast.sources.folders import STRICT_READ_OPTIONS, Folder, literal_path
from tillcast.sources.large_files import reassemble_records, read_chunks

ENCODING = "ISO-8859-1"
FILE_PATTERN = "*.[cC][sS][vV]"
# Files up to this size are read whole.
MAX_WHOLE_FILE_BYTES = 8 * 2**20
RECORDS_PER_PART = 1_000


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Read exports that share the same header, inferring the schema if none is given.

    ``multi_line`` allows line breaks in quoted fields, but limits parallelism to one task per file.
    """
    options = {
        "header": True,
        "encoding": ENCODING,
        "escape": '"',
        "multiLine": multi_line,
    }
    reader = spark.read.options(**options, **STRICT_READ_OPTIONS)
    df = reader.csv(path, schema, inferSchema=schema is None)
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: null_if_missing(column_named(name)) for name in string_columns}
    )


def archive_parts(
    archive: DataFrame, whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Return the file parts of an archive table with ``file_id``, ``file_name`` and ``csv_bytes``.

    Finding record boundaries is several times cheaper than parsing records, so a large file is
    split into chunks by the task that reads it, and the chunks are repartitioned. This applies to
    all files if the table has too few partitions to use every core.
    """
    content = col("csv_bytes")
    if (
        archive.rdd.getNumPartitions()
        < archive.sparkSession.sparkContext.defaultParallelism
    ):
        return _split_and_repartition(_decode_whole_files(archive, content))
    is_large = length(content) > whole_file_bytes
    large_file_parts = _split_and_repartition(
        _decode_whole_files(archive.filter(is_large), content)
    )
    return _decode_whole_files(archive.filter(~is_large), content).unionByName(
        large_file_parts
    )


def read_archive_headers(archive: DataFrame) -> DataFrame:
    """Like `archive_parts`, but without splitting files, for callers that only need the headers."""
    return _decode_whole_files(archive, col("csv_bytes"))


def read_folder_parts(
    spark: SparkSession, folder: str, whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read a folder of CSV files, or a single file, as parts; raise if the path does not exist.

    A file named ``<number>.csv`` uses that number as its ``file_id``; others use a file name hash.
    """
    if not Folder(spark, folder).exists():
        raise FileNotFoundError(f"There is no export folder at {folder}")
    return read_file_parts(spark, [folder], whole_file_bytes)


def list_exports(spark: SparkSession, folder: str) -> DataFrame:
    """List ``file_id`` and ``file_name`` for a folder's CSV files, including any that scans skip."""
    return _with_file_id(
        Folder(spark, folder).paths(FILE_PATTERN).select(_file_name_column())
    )


def scan_exports(spark: SparkSession, paths: Collection[str]) -> DataFrame:
    """Scan CSV files for their ``length`` and ``content``, skipping empty and hidden files."""
    files = (
        _create_reader(spark).format("binaryFile").load(list(map(literal_path, paths)))
    )
    return _with_file_id(files.select(_file_name_column(), "length", "content"))


def read_file_parts(
    spark: SparkSession,
    paths: Collection[str],
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read the files from `scan_exports` as parts. Size affects the read strategy, not the data."""
    files = scan_exports(spark, paths)
    is_large = col("length") > whole_file_bytes
    parts = _decode_whole_files(files.filter(~is_large), col("content"))
    if files.filter(is_large).count() == 0:
        return parts
    lines = _create_reader(spark).text(list(map(literal_path, paths)), lineSep="\n")
    chunks = read_chunks(
        lines.filter(col("_metadata.file_size") > whole_file_bytes), ENCODING
    )
    return parts.unionByName(_with_file_id(reassemble_records(chunks)))


def restore_archive(archive: DataFrame, folder: str) -> int:
    """Write every archived export to ``<file_id>.csv`` in a shared folder and return the count.

    Executors write through Arrow file systems. Each file is renamed into place once complete, and
    existing files are skipped, so this is safe for task retries and streams watching the folder.
    """
    target_uri = re.sub("^s3a:", "s3:", Folder(archive.sparkSession, folder).uri)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = arrow_fs.FileSystem.from_uri(
            target_uri.removeprefix("file:")
        )
        filesystem.create_dir(root)
        for batch in batches:
            for file_id, content in zip(batch["file_id"], batch["csv_bytes"]):
                path = f"{root}/{file_id}.csv"
                temp_path = f"{root}/_{uuid.uuid4().hex}.pending"
                if not filesystem.get_file_info(path).is_file:
                    with filesystem.open_output_stream(temp_path) as stream:
                        stream.write(content.as_buffer())
                    filesystem.move(temp_path, path)
            yield batch.select(["file_id"])

    return (
        archive.select("file_id", "csv_bytes")
        .mapInArrow(write_files, "file_id bigint")
        .count()
    )


def _create_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(pathGlobFilter=FILE_PATTERN, **STRICT_READ_OPTIONS)


def _decode_whole_files(files: DataFrame, content: Column) -> DataFrame:
    decoded = files.select(
        "file_id", "file_name", decode(content, ENCODING).alias("text")
    )
    header = csv_text.first_record(col("text"))
    return decoded.withColumns({"header": header, "starts_file": lit(True)})


def _split_and_repartition(files: DataFrame) -> DataFrame:
    chunks = posexplode_outer(
        csv_text.split_record_chunks(col("text"), RECORDS_PER_PART)
    )
    parts = files.select("file_id", "file_name", "header", chunks.alias("part", "text"))
    repartitioned = spread(parts, ["file_id", "part"])
    return repartitioned.withColumn("starts_file", expr("coalesce(part, 0) = 0")).drop(
        "part"
    )


def _file_name_column() -> Column:
    return substring_index("path", "/", -1).alias("file_name")


def _with_file_id(files: DataFrame) -> DataFrame:
    parsed_id = regexp_extract("file_name", r"^(0|-?[1-9]\d*)\.csv\z", 1).try_cast(
        "bigint"
    )
    return files.select(
        coalesce(parsed_id, xxhash64("file_name")).alias("file_id"), "*"
    )
