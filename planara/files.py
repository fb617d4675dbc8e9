"""Small-file I/O and directory listings on any file system that Spark is configured to access."""

from collections.abc import Iterable, Sequence
from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API, using a SparkSession's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._jvm = spark.sparkContext._jvm
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def size(self, path: str) -> int:
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).getLen()

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def read(self, path: str) -> bytes:
        with self._opened(path) as stream:
            return bytes(stream.readAllBytes())

    def write(self, path: str, chunks: Iterable[bytes]) -> None:
        with self._created(path) as stream:
            for chunk in chunks:
                stream.write(chunk)

    def claim(self, directory: str) -> None:
        """Mark a directory as managed by this library by writing a marker file next to it.

        Raises ``FileExistsError`` if the directory already exists without a marker.
        """
        parent, separator, name = directory.rstrip("/").rpartition("/")
        marker_path = f"{parent}{separator}.{name}.planara"
        if not self.exists(marker_path):
            if self.exists(directory):
                raise FileExistsError(
                    f"{directory} was not written by this library and is left alone"
                )
            self.write(marker_path, [])

    def publish(self, path: str, content: bytes) -> None:
        """Write a new file to a temporary path and then rename it, so that readers never see a partial file."""
        temp_path = f"{path}.draft"
        self.write(temp_path, [content])
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path) or not fs.rename(self._path(temp_path), hadoop_path):
            raise FileExistsError(f"another writer has published {path}")

    def concatenate(self, parts: Iterable[str], path: str) -> None:
        """Concatenate files into one by streaming them through a fixed-size buffer."""
        copy_bytes = getattr(self._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
        with self._created(path) as target:
            for part in parts:
                with self._opened(part) as source:
                    copy_bytes(source, target, _COPY_BUFFER_BYTES)

    def can_splice(self, path: str) -> bool:
        """Return whether the file system supports native concat, as HDFS does by relinking blocks."""
        fs, hadoop_path = self._locate(path)
        return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")

    def splice(self, parts: Sequence[str], path: str) -> None:
        """Merge part files using native concat. The parts must be temporary files in the same directory."""
        # Some file systems append to the target and others replace it. With an empty target, both are equivalent.
        self.write(temp_path := f"{parts[0]}.whole", [])
        fs, merged_path = self._locate(temp_path)
        fs.concat(
            merged_path,
            self._array(
                self._path, [self._path(part) for part in parts if self.size(part)]
            ),
        )
        context = getattr(self._jvm, "org.apache.hadoop.fs.FileContext").getFileContext(
            fs.getUri(), self._settings
        )
        rename_options = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
        context.rename(
            merged_path,
            self._path(path),
            self._array(rename_options, [rename_options.OVERWRITE]),
        )

    def _array(self, item_class: JavaClass, items: Sequence[JavaObject]) -> JavaObject:
        array = self._gateway.new_array(item_class, len(items))
        array[:] = items
        return array

    def _opened(self, path: str) -> closing:
        fs, hadoop_path = self._locate(path)
        return closing(fs.open(hadoop_path))

    def _created(self, path: str) -> closing:
        fs, hadoop_path = self._locate(path)
        return closing(fs.create(hadoop_path))
