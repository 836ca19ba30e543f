"""Small-file I/O and directory listings on any file system that Spark can access."""

from __future__ import annotations

import json
import posixpath
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def get_input_size(df: DataFrame) -> tuple[int, int]:
    """Return a DataFrame's input file count and total size in bytes, using Spark's existing file listing."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )
    return len(df._jdf.inputFiles()), size_bytes


class Files:
    """Wrapper around the Hadoop FileSystem API, for marker and metadata files that do not need a Spark job."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: Any) -> tuple[Any, Any]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        # Concatenate in the JVM: a long-running stream produces too many paths to fetch one by one over Py4J.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(hadoop_path)
        )
        joined_paths = (
            getattr(self._jvm, "scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\0")
        )
        return sorted(
            posixpath.basename(path) for path in joined_paths.split("\0") if path
        )

    def make_temporary_folder(self, parent_dir: str, name: str) -> str:
        """Create a directory that is deleted when the application exits. Fails if it already exists."""
        path = f"{parent_dir.rstrip('/')}/{name}"
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path

    def make_folder(self, path: str) -> None:
        """Create a directory if it does not exist."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def rename(self, source_path: str, target_path: str) -> None:
        """Move a file or directory within its file system. Fails if the target exists."""
        self._rename(source_path, target_path, "NONE")

    def rewrite_from(self, target_path: str, source_path: str) -> None:
        """Overwrite a file by moving a fully written file into its place."""
        self._rename(source_path, target_path, "OVERWRITE")

    def _rename(self, source_path: str, target_path: str, option: str) -> None:
        fs, source = self._locate(source_path)
        if fs.getUri().getScheme() == "file":
            # Bypass the checksum layer, which would also move the .crc sidecar file.
            fs = fs.getLocal(self._conf).getRawFileSystem()
        rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.valueOf(option)
        target = self._path_class(target_path)
        getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").rename(
            fs, source, target, options
        )

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file. Fails if it already exists."""
        self._write(path, content, may_exist=False)

    def rewrite_bytes(self, path: str, content: bytes) -> None:
        """Write a file, overwriting any existing content."""
        self._write(path, content, may_exist=True)

    def remove_folder(self, path: str) -> None:
        """Recursively delete a directory created by this run."""
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)

    def _write(self, path: str, content: bytes, may_exist: bool) -> None:
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, may_exist)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self, path: str) -> bytes:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, path: str, value: Any) -> None:
        self.write_bytes(path, json.dumps(value, indent=1).encode())

    def read_json(self, path: str) -> Any:
        return json.loads(self.read_bytes(path))
