"""Read and write small control files on any file system configured in Spark."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a mounted disk. Existing contents are never deleted or overwritten."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(location)
        self._files = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location: str = self._files.makeQualified(path).toString()

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self) -> bool:
        return self._files.exists(self._new_path(self.location))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        return [self._name_of(file_status) for file_status in self._glob(pattern)]

    def last_matching(self, pattern: str) -> str | None:
        """Return the last matching path in sort order, without fetching the others from the JVM."""
        matches = self._glob(pattern)
        return self._name_of(matches[-1]) if matches else None

    def size(self, name: str) -> int:
        return self._files.getContentSummary(
            self._new_path(self.path(name))
        ).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(self.path(name)))
        try:
            return bytes(
                self._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
            ).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        final_path, temp_path = (
            self._new_path(self.path(n))
            for n in (name, f"{name}.{uuid.uuid4().hex}.draft")
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise FileExistsError(self.path(name))

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subfolder and delete it on exit."""
        temp_dir = self._new_path(self.path(f"temporary-{uuid.uuid4().hex}"))
        if self._files.exists(temp_dir) or not self._files.mkdirs(temp_dir):
            raise OSError(f"Cannot make {temp_dir.toString()}")
        try:
            yield temp_dir.toString()
        finally:
            self._files.delete(temp_dir, True)

    def _glob(self, pattern: str) -> Sequence[JavaObject]:
        return self._files.globStatus(self._new_path(self.path(pattern))) or []

    def _name_of(self, file_status: JavaObject) -> str:
        return file_status.getPath().toString().removeprefix(f"{self.location}/")
