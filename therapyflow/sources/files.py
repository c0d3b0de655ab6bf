"""File listings and marker files, using the same Hadoop FileSystem API as Spark's readers."""

import json
import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession

COMMIT_MARKER = "_commit.json"
# Sibling folder of a table that holds replaced or incomplete output. It is never read.
SUPERSEDED_MARKER = "_superseded"


class Location:
    """A path on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the absolute path with its scheme, so that it resolves the same on every node."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def uri(self) -> str:
        """Return the qualified path as a URI, with special characters escaped."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.getFileStatus(path).isFile()

    def names(self) -> list[str]:
        """List a folder's non-hidden entries, or return an empty list if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def head(self, num_bytes: int) -> bytes:
        """Read the first `num_bytes` of a file, decompressing it based on its extension."""
        file_system, path = self._resolve()
        compression = self.spark._jvm.org.apache.hadoop.io.compress
        codec = compression.CompressionCodecFactory(file_system.getConf()).getCodec(
            path
        )
        stream = file_system.open(path)
        try:
            return bytes(
                (codec.createInputStream(stream) if codec else stream).readNBytes(
                    num_bytes
                )
            )
        finally:
            stream.close()

    def read_note(self) -> dict:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, metadata: dict) -> None:
        self.write_bytes(json.dumps(metadata).encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        file_system, path = self._resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not file_system.rename(temp_path, path):
            raise OSError(f"could not create {self.path}")

    def join_files(self, parts: list["Location"]) -> None:
        """Concatenate `parts` into this file. They must be in the same folder and may be deleted.

        Uses the file system's native concat if supported, and copies the bytes otherwise.
        """
        file_system, path = self._resolve()
        sources = [part._resolve()[1] for part in parts]
        sources = [
            source for source in sources if file_system.getFileStatus(source).getLen()
        ]
        supports_concat = file_system.hasPathCapability(
            path, "fs.capability.paths.concat"
        )
        with closing(file_system.create(path, False)) as output_stream:
            for source in [] if supports_concat else sources:
                with closing(file_system.open(source)) as input_stream:
                    input_stream.transferTo(output_stream)
        if supports_concat and sources:
            path_class = self.spark._jvm.org.apache.hadoop.fs.Path
            source_array = self.spark.sparkContext._gateway.new_array(
                path_class, len(sources)
            )
            for index, source in enumerate(sources):
                source_array[index] = source
            file_system.concat(path, source_array)

    def publish(self, write_fn: Callable[[str], None]) -> None:
        """Replace this folder with the output of `write_fn`. A failed write leaves it unchanged."""
        staging = self._aside()
        write_fn(str(staging))
        self.set_aside()
        staging.move_to(self)

    def set_aside(self) -> None:
        """Move any existing content to the superseded folder so that this path can be reused."""
        if self.exists():
            self.move_to(self._aside())

    def _aside(self) -> "Location":
        folder, separator, name = self.path.rpartition("/")
        return Location(
            self.spark,
            f"{folder}{separator}{SUPERSEDED_MARKER}/{name}-{uuid.uuid4().hex}",
        )

    def move_to(self, target: "Location") -> None:
        (file_system, path), (_, new_path) = self._resolve(), target._resolve()
        file_system.mkdirs(new_path.getParent())
        if not file_system.rename(path, new_path):
            raise OSError(f"could not move {self} to {target}")


class TemporaryFolder(Location):
    """A new, uniquely named subfolder that is deleted when the Spark application exits."""

    def __init__(self, parent: Location, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        file_system, path = self._resolve()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)

    def remove(self) -> None:
        file_system, path = self._resolve()
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)
