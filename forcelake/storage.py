"""Utilities for paths, small marker files and scratch space on any file system that Spark supports."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    length,
    lit,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCRATCH_SETTING = "spark.checkpoint.dir"

# Object stores rename by copying, but support conditional writes. These options reject an upload if its key exists.
_CONDITIONAL_WRITE_OPTIONS = {
    "s3a": {"fs.option.create.conditional.overwrite": "true"},
    "gs": {},
}
_MAX_CONCURRENT_MOVES = 16


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def join_path(folder: str, *names: str) -> str:
    return "/".join([folder.rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob characters so Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    if not matches:
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(matches)
    # Fetch all paths as one string to avoid a JVM round trip per path.
    return spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n").split("\n")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small file, or ``None`` if it doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(
            spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        ).decode()
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Parse a small JSON file, or return ``None`` if missing or invalid. A truncated marker means its step never started."""
    try:
        return json.loads(read_text(spark, path) or "")
    except json.JSONDecodeError:
        return None


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    _write_and_close(file_system.create(hadoop_path, True), data)


def _write_and_close(stream, data: bytes) -> None:
    try:
        stream.write(bytearray(data))
    finally:
        stream.close()


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small file if absent and return whether it was created. Exactly one concurrent caller succeeds."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    scheme = file_system.getUri().getScheme()
    temp_name = f".{uuid.uuid4().hex}.draft"
    if scheme == "file":
        return _link_if_absent(
            Path(file_system.makeQualified(hadoop_path).toUri().getPath()),
            temp_name,
            text,
        )
    if file_system.exists(hadoop_path):
        return False
    try:
        if scheme in _CONDITIONAL_WRITE_OPTIONS:
            builder = file_system.createFile(hadoop_path).recursive().overwrite(False)
            for option, value in _CONDITIONAL_WRITE_OPTIONS[scheme].items():
                builder = builder.must(option, value)
            _write_and_close(builder.build(), text.encode())
        else:
            temp_path = spark._jvm.org.apache.hadoop.fs.Path(
                hadoop_path.getParent(), temp_name
            )
            _write_and_close(file_system.create(temp_path, False), text.encode())
            if not file_system.rename(temp_path, hadoop_path):
                file_system.delete(temp_path, False)
                raise OSError(f"Failed to create {path}.")
    except (OSError, Py4JJavaError):
        if file_system.exists(hadoop_path):
            return False
        raise
    return True


def _link_if_absent(target: Path, temp_name: str, text: str) -> bool:
    """Create ``target`` with a hard link, since a rename on a local or mounted disk would overwrite an existing file."""
    temp_path = target.with_name(temp_name)
    target.parent.mkdir(parents=True, exist_ok=True)
    temp_path.write_bytes(text.encode())
    try:
        target.hardlink_to(temp_path)
    except FileExistsError:
        return False
    finally:
        temp_path.unlink()
    return True


def move_files(
    spark: SparkSession, source: str, target: str, files: Iterable[str]
) -> None:
    """Move ``files``, given relative to ``source``, to the same relative paths under ``target``."""
    file_system, _ = _resolve_hadoop_path(spark, target)
    path_class = spark._jvm.org.apache.hadoop.fs.Path

    def move_file(file: str) -> None:
        source_path = path_class(join_path(source, file))
        target_path = path_class(join_path(target, file))
        file_system.mkdirs(target_path.getParent())
        # An interrupted move on an object store can leave the file in both locations.
        if not (
            file_system.exists(target_path)
            or file_system.rename(source_path, target_path)
        ):
            raise OSError(f"Failed to move {file} from {source} to {target}.")

    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        list(pool.map(move_file, files))


def relative_file_path(
    spark: SparkSession, folder: str, uri: Column | None = None
) -> Column:
    """Return the path of an encoded ``uri`` relative to ``folder``. Defaults to each row's source file."""
    uri = col("_metadata.file_path") if uri is None else uri
    depth = qualify_path(spark, folder).rstrip("/").count("/") + 1
    return decoded(substr(uri, length(substring_index(uri, "/", depth)) + 2))


def decoded(uri: Column) -> Column:
    """Percent-decode part of a file URI, preserving literal plus signs."""
    return when(
        uri.contains("%"), url_decode(replace(uri, lit("+"), lit("%2B")))
    ).otherwise(uri)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the cluster's shared ``spark.checkpoint.dir``.

    Only local sessions fall back to a temporary folder. Lazily evaluated results may still read
    from the path, so cleanup is left to the folder's lifecycle policy.
    """
    context = spark.sparkContext
    root = spark.conf.get(SCRATCH_SETTING, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {SCRATCH_SETTING} to a folder that all executors can read and write."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="forcelake-"))
        root = context.getCheckpointDir()
    return qualify_path(spark, join_path(root, f"{label}-{uuid.uuid4().hex}"))


def materialize(
    frame: DataFrame,
    label: str = "step",
    partition_by: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Write ``frame`` to scratch space with the given Parquet writer ``options`` and read it back.

    This truncates the lineage in a way that survives executor loss, freezes partition-dependent
    values, and gives the planner accurate size statistics so it only broadcasts small tables.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, label)
    frame.write.options(**options).parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(frame.schema).parquet(escape_glob(path))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows that Spark can optimize without starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
