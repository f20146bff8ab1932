"""Path utilities for any Hadoop-compatible file system."""

from itertools import permutations
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches at least one file or folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob_relative_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern, relative to ``folder``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    matched_paths = (
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )
    return ["/".join(path.split("/")[-depth:]) for path in matched_paths]


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, failing if ``target`` already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, target)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{target} exists already")
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], hadoop_path):
        raise OSError(f"could not rename {source} to {target}")


def read_metadata_file(spark: SparkSession, path: str) -> str:
    """Read a small metadata file as text."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_metadata_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small metadata file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def check_paths(spark: SparkSession, inputs: list[str], outputs: list[str]) -> None:
    """Fail fast if an input is missing, an output already exists or the output paths overlap."""
    for path in inputs:
        if not glob_exists(spark, path):
            raise FileNotFoundError(f"input {path} does not exist")
    for path in outputs:
        if exists(spark, path):
            raise FileExistsError(f"output {path} exists already")
    qualified_outputs = [qualify_path(spark, path) + "/" for path in outputs]
    if any(
        child.startswith(parent) for child, parent in permutations(qualified_outputs, 2)
    ):
        raise ValueError(f"the outputs {', '.join(outputs)} overlap")


class ManagedFolder:
    """A uniquely named folder owned by this run. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{label}-{uuid4().hex}"

    def remove(self, child: str = "") -> None:
        """Recursively delete the folder, or only its ``child`` path if one is given."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, f"{self.path}/{child}")
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
