"""Parquet and CSV files: writing, reading back, single-file exports.

CSV settings follow RFC 4180 so values survive a round trip: quotes are
doubled (not backslash-escaped), fields may hold newlines, leading and
trailing blanks are kept, NULL is an empty field and an empty string is
written as ``""``. On read, an unquoted empty field is NULL and a quoted
empty field is the empty string.
"""

from __future__ import annotations

import csv
import io
import json
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Read-side marker for "unquoted empty field": a random value that no data holds.
_NULL_MARK = "null-5f0c3b1e-9a64-4c1d-8b0e-2f7a61d9c3aa"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": _NULL_MARK,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "mode": "FAILFAST",
}


def rebalanced(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Group rows by the output partition columns before a partitioned write.

    The ``rebalance`` hint lets adaptive execution keep each output partition
    in as few tasks as its size needs and split an oversized one, so a write
    makes a handful of files per partition instead of one per task and
    partition, without piling a huge partition onto one task.
    """
    if not partition_by:
        return df
    return df.hint("rebalance", *partition_by)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` and return the stored table."""
    writer = rebalanced(df, partition_by).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` as headered CSV part files under the new folder ``path``."""
    writer = rebalanced(df, partition_by).write.mode(mode).options(**CSV_WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = True, **options: str
) -> DataFrame:
    """Read headered CSV with a declared schema; the header must name the columns in order.

    ``multi_line`` allows quoted newlines but makes each file a single task;
    turn it off for files without free text so large files are split.
    """
    opts = dict(CSV_READ_OPTIONS, enforceSchema="false", multiLine=str(multi_line).lower(), **options)
    return spark.read.options(**opts).schema(schema).csv(path)


def _hadoop(spark: SparkSession):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jvm, conf


def _fs(spark: SparkSession, path: str):
    jvm, conf = _hadoop(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme and authority included)."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString().rstrip("/")


def list_folders(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """(name, full path) of the sub-folders of ``path``."""
    fs, p = _fs(spark, path)
    return [(s.getPath().getName(), s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory()]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a file or folder this library created in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the data files at or below ``path``; names that begin with ``_`` or ``.`` are hidden, as in table scans."""
    fs, p = _fs(spark, path)
    root, found, listed = fs.makeQualified(p).toString(), [], fs.listFiles(p, True)
    while listed.hasNext():
        name = listed.next().getPath().toString()
        if not any(part.startswith(("_", ".")) for part in name[len(root):].split("/")):
            found.append(name)
    return sorted(found)


def read_text(spark: SparkSession, path: str) -> str:
    """The whole text of a small file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text_over(spark: SparkSession, text: str, path: str) -> None:
    """Write a small file; readers see the old one until the new one is complete."""
    staged = staging_path(path)
    fs, p = _fs(spark, staged)
    stream = fs.create(p)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    rename_over(spark, staged, path)


def rename_over(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``, replacing a file at ``dst`` in one rename.

    Uses ``FileContext.rename`` with OVERWRITE, which is atomic on HDFS and on
    local POSIX file systems.
    """
    jvm, conf = _hadoop(spark)
    src_p = jvm.org.apache.hadoop.fs.Path(src)
    dst_p = jvm.org.apache.hadoop.fs.Path(dst)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst_p.toUri(), conf)
    rename_opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    rename_opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(src_p, dst_p, rename_opts)


def export_single_csv(df: DataFrame, file_path: str, gathered: bool = False) -> str:
    """Write ``df`` as exactly one headered CSV file at ``file_path``, replacing it atomically.

    All upstream work stays distributed; only the final write runs in one
    task, which the one-file format requires. The file is first written to a
    staging folder next to the target and then renamed over the old file, so
    readers see either the old or the new export, never a partial one, and a
    failed run leaves the old export in place. A replaced export is kept as a
    copy under ``_replaced/`` beside it. Rows that are ``gathered`` are in one partition already.
    """
    spark = df.sparkSession
    parent = file_path.rsplit("/", 1)[0]
    staging = f"{parent}/_staging-{uuid.uuid4().hex[:12]}"
    write_csv(df if gathered else df.repartition(1), staging)
    fs, staging_p = _fs(spark, staging)
    parts = [s.getPath().toString() for s in fs.listStatus(staging_p) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    target_fs, target_p = _fs(spark, file_path)
    if target_fs.exists(target_p):
        # Keep the previous export: copy it aside, then rename the new file over it.
        jvm, conf = _hadoop(spark)
        keep = jvm.org.apache.hadoop.fs.Path(replaced_path(file_path))
        jvm.org.apache.hadoop.fs.FileUtil.copy(target_fs, target_p, target_fs, keep, False, conf)
    rename_over(spark, parts[0], file_path)
    remove_path(spark, staging)
    return file_path


def replaced_path(target: str) -> str:
    """Where a replaced version of ``target`` is kept: a fresh name in a
    ``_replaced`` folder beside it (hidden from table scans by the ``_``)."""
    parent, name = target.rstrip("/").rsplit("/", 1)
    return f"{parent}/_replaced/{name}-{uuid.uuid4().hex[:12]}"


def version_path(target: str) -> str:
    """A fresh folder for one version of the table ``target``, beside it and hidden from scans of the parent folder."""
    parent, name = target.rstrip("/").rsplit("/", 1)
    return f"{parent}/_versions/{name}-{uuid.uuid4().hex[:12]}"


def staging_path(target: str) -> str:
    """A fresh folder beside ``target`` whose name starts with ``_``, so table
    scans of the parent folder skip it."""
    parent, name = target.rstrip("/").rsplit("/", 1)
    return f"{parent}/_staging/{name}-{uuid.uuid4().hex[:12]}"


def replace_folder(spark: SparkSession, staged: str, target: str) -> None:
    """Swap a fully written ``staged`` folder into place at ``target``.

    The previous folder is moved to ``_replaced/`` beside the target and kept
    there (nothing is deleted; clean it up under your retention policy). If the
    new one cannot be moved in, the previous folder is moved back.
    """
    aside = move_aside(spark, target)
    moved = False
    try:
        moved = _move(spark, staged, target)
    finally:
        if not moved and aside is not None:
            _move(spark, aside, target)
    if not moved:
        raise RuntimeError(f"could not move {staged} to {target}")


def _move(spark: SparkSession, source: str, target: str) -> bool:
    fs, target_p = _fs(spark, target)
    fs.mkdirs(target_p.getParent())
    return bool(fs.rename(_fs(spark, source)[1], target_p))


def move_aside(spark: SparkSession, target: str) -> str | None:
    """Move ``target``, if there is one, to ``_replaced/`` beside it; returns its new path."""
    if not path_exists(spark, target):
        return None
    aside = replaced_path(target)
    if not _move(spark, target, aside):
        raise RuntimeError(f"could not move {target} aside")
    return aside


def write_parquet_replacing(df: DataFrame, target: str, partition_by: list[str] | None = None) -> DataFrame:
    """Compute ``df`` into a staging folder, then swap it in for ``target``.

    A failure while computing (for example a failed data check) leaves the
    previous table at ``target`` intact.
    """
    spark = df.sparkSession
    staged = staging_path(target)
    write_parquet(df, staged, partition_by)
    replace_folder(spark, staged, target)
    return spark.read.parquet(target)


def write_csv_replacing(df: DataFrame, target: str) -> str:
    """Write ``df`` as headered CSV files in the folder ``target``, replacing what was there once all are complete.

    There are as many files as the size of the rows asks for, and one with only the header if there are none.
    """
    staged = staging_path(target)
    write_csv(df.hint("rebalance"), staged)
    replace_folder(df.sparkSession, staged, target)
    return target


def csv_header(spark: SparkSession, path: str) -> tuple[str, ...] | None:
    """Column names of one CSV file; None for an empty file. Reads only the file's beginning."""
    jvm = spark.sparkContext._jvm
    fs, p = _fs(spark, path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        line = text = reader.readLine()
        # A quoted name may hold newlines.
        while line is not None and text.count('"') % 2:
            line = reader.readLine()
            text += "\n" + (line or "")
    finally:
        reader.close()
    return None if text is None else tuple(next(csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline="")), ()))


def scan_csv_by_header(spark: SparkSession, path: str, columns: list[str], partition_columns: Iterable[str] = ()) -> DataFrame:
    """Read headered CSV files by column name, all values as strings.

    ``path`` is a file or a folder of files, each with its own header: columns may come in any order,
    further ones are ignored and absent ones are NULL. Files with the same header are read together.
    ``partition_columns`` are taken from folder names (``name=value``). Empty fields read as NULL. Quoted commas,
    quotes, newlines and surrounding blanks are kept.
    """
    paths = list_files(spark, path)
    with ThreadPoolExecutor(16) as pool:
        headers = pool.map(lambda p: csv_header(spark, p), paths)
    groups: dict[tuple[str, ...], list[str]] = {}
    for header, name in zip(headers, paths):
        if header is not None:
            groups.setdefault(header, []).append(name)
    wanted = [*columns, *partition_columns]
    result = spark.createDataFrame([], StructType([StructField(c, StringType()) for c in wanted]))
    for header, names in groups.items():
        reader = (
            spark.read.option("header", "true")
            .option("multiLine", "true")
            .option("escape", '"')
            .option("quote", '"')
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("encoding", "UTF-8")
            # Columns get their names by place, so that odd or repeated names in a file do no harm.
            .schema(StructType([StructField(f"_field{i}", StringType()) for i in range(len(header))]))
        )
        if partition_columns:
            reader = reader.option("basePath", path)
        found = {c: F.col(f"_field{header.index(c)}") for c in columns if c in header}
        found |= {c: F.col(c).cast("string") for c in partition_columns}
        result = result.unionByName(reader.csv(names).select(*[found.get(c, F.lit(None).cast("string")).alias(c) for c in wanted]))
    return result


def publish_release(df: DataFrame, folder: str, max_rows: int) -> list[str]:
    """Export ``df`` as several headered CSV files of at most ``max_rows`` rows, visible all at once.

    The files go to a folder of their own under ``releases/``. Readers follow ``manifest.json``, which names the files of one release and is
    replaced in one rename when the new files are complete: until then, and if the rows cannot be computed or there
    are none, the previous release stays. Earlier releases are kept; remove them under your retention policy.
    """
    spark = df.sparkSession
    release = f"releases/{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).option("maxRecordsPerFile", str(max_rows)).csv(f"{folder}/{release}")
    names = [name.rsplit("/", 1)[1] for name in list_files(spark, f"{folder}/{release}")]
    if not names or read_csv(spark, f"{folder}/{release}", df.schema).limit(1).count() == 0:
        raise ValueError("a release needs at least one row")
    write_text_over(spark, json.dumps({"folder": release, "files": names}, indent=1), f"{folder}/manifest.json")
    return names


def read_release(spark: SparkSession, folder: str, schema: StructType, file_column: str = "file") -> DataFrame:
    """The rows of the release that the manifest names, with the name of the file that held each."""
    manifest = json.loads(read_text(spark, f"{folder}/manifest.json"))
    opts = dict(CSV_READ_OPTIONS, enforceSchema="false")
    rows = spark.read.options(**opts).schema(schema).csv([f"{folder}/{manifest['folder']}/{name}" for name in manifest["files"]])
    return rows.select("*", F.col("_metadata.file_name").alias(file_column))
