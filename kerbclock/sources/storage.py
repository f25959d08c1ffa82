"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


def join_path(folder: str, *segments: str) -> str:
    """Join path segments onto a folder. Unlike ``pathlib``, this preserves a ``scheme://``."""
    return "/".join([str(folder).rstrip("/"), *segments])


class Storage:
    """Wrapper for the Hadoop FileSystem API, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop_class("fs.Path")

    def _hadoop_class(self, name: str):
        return getattr(self._gateway.jvm, f"org.apache.hadoop.{name}")

    def _locate(self, path: str):
        hadoop_path = self._path(str(path))
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, listing only the folders it traverses."""
        fs, hadoop_path = self._locate(pattern)
        return [
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        ]

    def part_files(self, folder: str) -> list[str]:
        """List the Spark part files in a folder, sorted by partition index."""
        parts = self.glob(join_path(folder, "part-*"))
        return sorted(
            parts, key=lambda path: (int(path.split("/")[-1].split("-")[1]), path)
        )

    def move_into(self, file: str, folder: str) -> None:
        """Move a file into a folder, creating the folder if needed."""
        fs, source = self._locate(file)
        fs.mkdirs(self._path(str(folder)))
        self.rename(file, join_path(folder, source.getName()))

    def rename(self, file: str, new_path: str) -> None:
        fs, source = self._locate(file)
        if not fs.rename(source, self._path(new_path)):
            raise OSError(f"Could not rename {file} to {new_path}")

    def write(self, target: str, content: bytes) -> None:
        """Write a small new file."""
        self.concatenate(content, (), target)

    def publish(self, staged_file: str, target: str) -> None:
        """Rename a staged file over the target, so that readers never see a partial write."""
        fs, hadoop_path = self._locate(target)
        file_context = self._hadoop_class("fs.FileContext").getFileContext(
            fs.getUri(), self._configuration
        )
        rename_enum = self._hadoop_class("fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context.rename(self._path(staged_file), hadoop_path, options)

    def concatenate(self, header: bytes, parts: Iterable[str], target: str) -> None:
        """Concatenate the header and part files into a new file, using a fixed-size buffer."""
        fs, hadoop_path = self._locate(target)
        with closing(fs.create(hadoop_path, False)) as output:
            output.write(header)
            for part in parts:
                with closing(fs.open(self._path(part))) as source:
                    self._hadoop_class("io.IOUtils").copyBytes(
                        source, output, _COPY_BUFFER_BYTES
                    )

    def new_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        folder = join_path(parent, f"{prefix}-{uuid.uuid4().hex}")
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return folder

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a temporary folder hidden from readers of ``parent``, and delete it on exit."""
        folder = self.new_folder(parent, "_staging")
        try:
            yield folder
        finally:
            fs, hadoop_path = self._locate(folder)
            fs.delete(hadoop_path, True)
