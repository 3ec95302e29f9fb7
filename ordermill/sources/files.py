"""File utilities built on the Hadoop FileSystem API, so they work with any path Spark can read."""

from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Map names to sizes in bytes for a file or a folder's entries, skipping those Spark treats as hidden."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    sizes = {
        status.getPath().getName(): status.getLen()
        for status in file_system.listStatus(hadoop_path)
    }
    return {
        name: size for name, size in sizes.items() if not name.startswith(("_", "."))
    }


def fingerprint(spark: SparkSession, file_uris: list[str]) -> str:
    """Hash file metadata to detect rewritten files or a changed file list. No content is read."""
    if not file_uris:
        return "no files"
    listing = spark.read.format("binaryFile").load([unquote(uri) for uri in file_uris])
    return str(
        listing.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


class TemporaryFolder:
    """A new, uniquely named folder that is deleted on ``discard`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def move_content(self, target: str) -> None:
        """Move this folder's contents, except hidden files, to another folder on the same file system."""
        for name in list_sizes(self._spark, self.path):
            source, destination = (
                _resolve_hadoop_path(self._spark, f"{folder}/{name}")[1]
                for folder in (self.path, target)
            )
            if not self._file_system.rename(source, destination):
                raise OSError(f"Could not move {name} from {self.path} to {target}.")

    def discard(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
