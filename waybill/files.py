"""Directory listing and small metadata file I/O for any Hadoop-compatible file system."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

# Spark writes this marker last, so its presence means the write completed.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Match the CSV dialect of other tools: a header row, doubled quotes, and literal backslashes.
CSV_QUOTE_OPTIONS = {"escape": '"'}
# For files written with CSV_WRITE_OPTIONS. Use ``sources.csv_records`` for external files.
CSV_READ_OPTIONS = {
    **CSV_QUOTE_OPTIONS,
    "header": "true",
    "multiLine": "true",
    "lineSep": "\n",
}
CSV_WRITE_OPTIONS = {
    **CSV_QUOTE_OPTIONS,
    "header": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Fields may contain line breaks, so part files are not splittable. For rows of up to 500 bytes,
    # this keeps each file within Spark's 128 MB input partition size.
    "maxRecordsPerFile": "250000",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_FILE_STATUS_PATTERN = re.compile(r"\{path=(.*?); isDirectory=(true|false);", re.DOTALL)
_READ_BUFFER_BYTES = 2**16


class FolderEntry(NamedTuple):
    name: str
    is_folder: bool


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """Hadoop FileSystem wrapper that resolves names relative to a base folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._locate("").getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def qualified_path(self) -> str:
        """Return the absolute path including its scheme, as Spark reports it."""
        return self._file_system.makeQualified(self._locate("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._file_system.exists(self._locate(name))

    def is_finished(self, name: str) -> bool:
        """Return whether the subfolder has the success marker of a completed Spark write."""
        return self.exists(f"{name}/{SUCCESS_MARKER}")

    def entries(self, pattern: str = "[^_.]*") -> list[FolderEntry]:
        """List entries matching a glob, sorted by name. Defaults to non-hidden children."""
        root = self.qualified_path().rstrip("/")
        statuses = self._file_system.globStatus(
            self._path(f"{literal_path(root)}/{pattern}")
        )
        # Fetch the listing as one string; separate JVM calls would cost milliseconds per entry.
        text = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            statuses
        )
        matches = _FILE_STATUS_PATTERN.findall(text)
        return sorted(
            FolderEntry(path[len(root) + 1 :], flag == "true") for path, flag in matches
        )

    def lines(self, name: str) -> Iterator[str]:
        """Lazily yield the lines of a file, including line endings."""
        stream = self._file_system.open(self._locate(name))
        remainder = b""
        try:
            while chunk := stream.readNBytes(_READ_BUFFER_BYTES):
                *complete_lines, remainder = (remainder + chunk).split(b"\n")
                yield from (
                    line.decode(errors="replace") + "\n" for line in complete_lines
                )
            yield remainder.decode(errors="replace")
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        stream = self._file_system.create(self._locate(f"{name}.draft"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(f"{name}.draft", name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        target = self._locate(new_name)
        self._file_system.mkdirs(target.getParent())
        if self.exists(new_name) or not self._file_system.rename(
            self._locate(name), target
        ):
            raise OSError(f"Could not move {self / name} to {self / new_name}")

    def _locate(self, name: str):
        return self._path(self / name)

    def _path(self, path: str):
        return getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
