"""Directory operations on any file system configured in Spark: local, HDFS or an object store."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession

from mobility.session import get_shared_folder


class Folder:
    """A Hadoop path wrapper that supports listing and creating files, but not deleting them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def is_at(self, path: str) -> bool:
        """Return whether ``path`` resolves to the same fully qualified path as this folder."""
        other = Folder(self.spark, path)
        this_path, other_path = (
            folder._files.makeQualified(folder._hadoop_path) for folder in (self, other)
        )
        return this_path.equals(other_path)

    def is_file(self) -> bool:
        return self._files.isFile(self._hadoop_path)

    def local_path(self) -> str | None:
        """Return the local path, or None if the folder is not on the local file system."""
        uri = self._files.makeQualified(self._hadoop_path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def create(self) -> None:
        self._files.mkdirs(self._hadoop_path)

    def mark(self, name: str) -> bool:
        """Create an empty marker file in the folder. Return False if it already exists."""
        return self._files.createNewFile(self._hadoop_path.suffix(f"/{name}"))

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching ``pattern``, relative to this folder."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._hadoop_path.suffix(f"/{pattern}")) or []
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def any_file_name(self) -> str | None:
        """Return the name of the first entry in the folder listing, or None if it is empty."""
        statuses = self._files.listStatusIterator(self._hadoop_path)
        return statuses.next().getPath().getName() if statuses.hasNext() else None

    def parquet_columns(self) -> set[str] | None:
        """Return the lowercase column names of this file, or of the folder's first non-hidden file.

        Only the Parquet footer is read. Return None if there is no such file.
        """
        parquet = self.spark._jvm.org.apache.parquet.hadoop
        for status in self._visible_files():
            input_file = parquet.util.HadoopInputFile.fromStatus(
                status, self._files.getConf()
            )
            with closing(parquet.ParquetFileReader.open(input_file)) as reader:
                schema_text = reader.getFileMetaData().getSchema().toString().lower()
            return set(re.findall(r"^  \w+ \S+ (\w+)", schema_text, re.MULTILINE))
        return None

    def version(self) -> str:
        """Return a hash that changes whenever a non-hidden file is added, removed or rewritten."""
        file_metadata = [
            (status.getPath().toString(), status.getLen(), status.getModificationTime())
            for status in self._visible_files()
        ]
        return hashlib.sha256(repr(sorted(file_metadata)).encode()).hexdigest()

    def _visible_files(self, directory=None) -> Iterator:
        statuses = self._files.listStatusIterator(directory or self._hadoop_path)
        while statuses.hasNext():
            status = statuses.next()
            if not status.getPath().getName().startswith((".", "_")):
                yield from (
                    [status]
                    if status.isFile()
                    else self._visible_files(status.getPath())
                )


class ScratchFolder(Folder):
    """A uniquely named temporary folder that is deleted when the run ends.

    It only contains files created by this run, so it is the only place where the library
    deletes files.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{get_shared_folder(spark).rstrip('/')}/mobility-{uuid.uuid4().hex}"
        )
        self.create()
        self._files.deleteOnExit(self._hadoop_path)

    def remove(self, subfolder: Folder) -> None:
        relative_path = subfolder.path.removeprefix(f"{self.path}/")
        if relative_path == subfolder.path or ".." in relative_path.split("/"):
            raise ValueError(f"{subfolder.path} was not made by this run")
        self._files.delete(subfolder._hadoop_path, True)
