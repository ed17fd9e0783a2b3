"""Lightweight metadata operations on Spark's configured file system (HDFS, object store or local)."""

from pyspark.sql import SparkSession

# Write options for local and mounted disks, where Hadoop would otherwise write a hidden ".crc" checksum
# file next to every file, doubling the file count. Other file systems are not affected.
NO_CHECKSUM_FS_CONFIG = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class Folder:
    """A directory accessed through the session's Hadoop configuration. No method deletes data."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(path)
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(hadoop_path)

    @property
    def uri(self) -> str:
        """The fully qualified URI, in the format used by Spark's binary file source."""
        return self._path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def has(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory called ``name``."""
        return self._fs.exists(self._new_path(self._path, name))

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self._fs.getContentSummary(self._path).getLength()

    def holds_data(self) -> bool:
        """Return whether the directory tree contains a non-empty file, stopping at the first one found."""
        files = self._fs.listFiles(self._path, True)
        while files.hasNext():
            if files.next().getLen():
                return True
        return False

    def subfolders(self) -> list[str]:
        """Return the names of the immediate subdirectories, or an empty list if the directory does not exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries if entry.isDirectory()]

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def publish_as(self, target: "Folder") -> None:
        """Atomically rename this directory to ``target``; raise if ``target`` already exists."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"{target.uri} was written by another job")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str, temp_name: str) -> None:
        """Atomically write the file ``name`` by renaming a temporary file; raise if it already exists."""
        temp_path = self._new_path(self._path, temp_name)
        target_path = self._new_path(self._path, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.uri}/{name} was written by another job")
