"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or folder on one of the session's Hadoop file systems (local, HDFS or an object store)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """The sorted names in this folder; none if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this folder that matches a glob pattern, if any."""
        matches = self._fs.globStatus((self / pattern)._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def parquet_columns(self) -> list[str]:
        """Read the top-level column names from this Parquet file's footer without running a Spark job."""
        parquet = self.spark._jvm.org.apache.parquet.hadoop
        reader = parquet.ParquetFileReader.open(
            parquet.util.HadoopInputFile.fromPath(self._path, self._fs.getConf())
        )
        try:
            schema = reader.getFileMetaData().getSchema()
            return [
                schema.getFieldName(index) for index in range(schema.getFieldCount())
            ]
        finally:
            reader.close()

    def create_text(self, text: str) -> None:
        self.create_file(text.encode())

    def create_file(self, content: bytes) -> None:
        """Atomically create a small file. An existing file is never overwritten."""
        folder, _, name = self.path.rpartition("/")
        temp_file = HadoopPath(self.spark, f"{folder}/_{name}.{uuid4().hex}")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: HadoopPath) -> None:
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(
                f"cannot create {target.path}; is another job writing there?"
            )

    def new_folder(self, prefix: str) -> ManagedFolder:
        return ManagedFolder(self, prefix)


class ManagedFolder(HadoopPath):
    """A folder created by this run with a unique random name. This module can delete only these folders."""

    def __init__(self, parent: HadoopPath, prefix: str):
        self.name = f"{prefix}-{uuid4().hex[:16]}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
