"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Callable

from pyspark.sql import SparkSession


class Files:
    """Inspects paths and writes small marker files using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        self._path_class = getattr(jvm, "org.apache.hadoop.fs.Path")
        self._gzip_class = getattr(jvm, "java.util.zip.GZIPInputStream")
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()

    def _open(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        """Return whether the path is a directory. The path must exist."""
        fs, hadoop_path = self._open(path)
        return fs.getFileStatus(hadoop_path).isDirectory()

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        fs, hadoop_path = self._open(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))

    def any_name(self, directory: str, pattern: str = "*") -> str | None:
        """Return one name matching the glob, if any. Unlike :meth:`names`, suits large directories."""
        fs, hadoop_path = self._open(f"{directory}/{pattern}")
        entries = fs.globStatus(hadoop_path)
        return entries[0].getPath().getName() if entries else None

    def read_text(self, path: str) -> str:
        """Read the full contents of a small file as text."""
        return self.read_start(path, 2**31 - 1).decode()

    def read_start(self, path: str, length: int) -> bytes:
        """Read up to ``length`` bytes from the start of a file, decompressing ``.gz`` files."""
        fs, hadoop_path = self._open(path)
        stream = fs.open(hadoop_path)
        try:
            if path.endswith(".gz"):
                stream = self._gzip_class(stream)
            return bytes(stream.readNBytes(length))
        finally:
            stream.close()

    def create_text(self, path: str, text: str = "") -> None:
        """Write a new text file, failing if it already exists."""
        fs, hadoop_path = self._open(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Move a file or directory, merging into an existing directory without overwriting files."""
        fs, hadoop_path = self._open(source)
        if not self.exists(target):
            if not fs.rename(hadoop_path, self._path_class(target)):
                raise OSError(f"could not move {source} to {target}")
        elif self.is_folder(source):
            for name in self.names(source):
                self.move(f"{source}/{name}", f"{target}/{name}")

    def create_temporary_folder(self, path: str) -> Callable[[], None]:
        """Create a directory that is deleted on application exit; return a callback to delete it early."""
        fs, hadoop_path = self._open(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

        def remove() -> None:
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)

        return remove
