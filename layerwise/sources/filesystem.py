"""File operations missing from the DataFrame API, for any filesystem that Spark supports."""

from collections.abc import Sequence
from contextlib import closing
from itertools import combinations, product
from uuid import uuid4

from pyspark.sql import SparkSession

# Marker file that Spark adds to a directory after a successful write.
SUCCESS_MARKER = "_SUCCESS"


def _hadoop_path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = _hadoop_path(spark, path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded URI of a path, matching `_metadata.file_path`."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return (
        _hadoop_path(spark, fs.makeQualified(hadoop_path).toString()).toUri().toString()
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the existing paths that match a glob pattern."""
    fs, hadoop_path = _resolve_filesystem(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def list_hidden_paths(spark: SparkSession, directory: str) -> list[str]:
    """Recursively list paths that Spark ignores by name, except success markers and checksums."""
    fs, _ = _resolve_filesystem(spark, directory)
    hidden_paths, level_glob = [], directory.rstrip("/")
    while fs.globStatus(_hadoop_path(spark, f"{level_glob}/*")):
        hidden_paths += glob_paths(spark, f"{level_glob}/{{_*,.*,*._COPYING_}}")
        level_glob += "/*"
    return [
        path
        for path in hidden_paths
        if not path.endswith((f"/{SUCCESS_MARKER}", ".crc"))
    ]


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains Spark's success marker."""
    return bool(glob_paths(spark, f"{path}/{SUCCESS_MARKER}"))


def require_path(spark: SparkSession, path: str) -> None:
    """Raise `FileNotFoundError` if nothing matches the path or glob pattern."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if not fs.globStatus(hadoop_path):
        raise FileNotFoundError(f"No such file or folder: {path}")


def require_disjoint_paths(
    spark: SparkSession, *, inputs: Sequence[str], outputs: Sequence[str]
) -> None:
    """Raise `ValueError` if an output path contains, or is inside, an input or another output."""
    uris = {
        path: full_uri(spark, path).rstrip("/") + "/" for path in (*inputs, *outputs)
    }
    for output, other in (*product(outputs, inputs), *combinations(outputs, 2)):
        if uris[other].startswith(uris[output]):
            raise ValueError(f"Writing {output} would replace {other}")
        if uris[output].startswith(uris[other]):
            raise ValueError(f"Writing {output} would add files to {other}")


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise `ValueError` if `path` is non-empty and does not look like previous Spark output."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext():
        if not fs.globStatus(
            _hadoop_path(spark, f"{path}/{{{SUCCESS_MARKER},_temporary,part-*}}")
        ):
            raise ValueError(
                f"Will not replace {path}, which is not the output of an earlier run"
            )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to a new path whose parent directory already exists."""
    fs, target_path = _resolve_filesystem(spark, target)
    if fs.exists(target_path) or not fs.rename(
        _hadoop_path(spark, source), target_path
    ):
        raise OSError(f"Could not move {source} to {target}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not make the folder {path}")


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


class TemporaryFolder:
    """A new, uniquely named directory under `parent` that is deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        make_folder(spark, self.path)
        self._files, self._location = _resolve_filesystem(spark, self.path)
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._files.cancelDeleteOnExit(self._location)
        self._files.delete(self._location, True)
