"""Direct file access to shared directories from Python tasks, bypassing Spark's table I/O."""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem, copy_files
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from factmill.sources.storage import Folder

_LOG = logging.getLogger(__name__)
# Hadoop URI schemes mapped to their Arrow equivalents, where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class TaskFolder:
    """A directory accessed via Arrow. Files are write-once, so task retries cannot conflict."""

    files: FileSystem
    path: str

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> TaskFolder | None:
        """Open the existing directory at ``path``, or return None if Arrow cannot access it."""
        scheme, _, location = Folder(spark, path).full_path().partition(":")
        if scheme == "file":
            return cls(LocalFileSystem(), location)
        uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
        try:
            folder = cls(*FileSystem.from_uri(uri))
            if folder.files.get_file_info(folder.path).type != FileType.Directory:
                raise FileNotFoundError(folder.path)
            return folder
        except (OSError, pa.ArrowException) as error:
            _LOG.warning("Python tasks cannot reach %s: %s", path, error)
            return None

    def subfolder(self, name: str) -> TaskFolder:
        """Return a subdirectory, creating it if it does not exist."""
        self.files.create_dir(f"{self.path}/{name}")
        return TaskFolder(self.files, f"{self.path}/{name}")

    def add(self, content: bytes | pa.Buffer, suffix: str) -> str:
        """Write ``content`` to a uniquely named file and return the file name."""
        file_name = uuid.uuid4().hex + suffix
        with self.files.open_output_stream(f"{self.path}/{file_name}") as stream:
            stream.write(content)
        return file_name

    def contents(self) -> Iterator[bytes]:
        """Yield the contents of each file in the directory."""
        for file_info in self.files.get_file_info(FileSelector(self.path)):
            with self.files.open_input_stream(file_info.path) as stream:
                yield stream.read()

    def memory_map(self, file_name: str) -> pa.MemoryMappedFile:
        """Memory-map a file so that all tasks on a machine share the pages they access.

        Remote files are first downloaded to the ``SparkFiles`` root directory, once per executor.
        If an executor is lost, its replacement downloads the file again.
        """
        if isinstance(self.files, LocalFileSystem):
            return pa.memory_map(f"{self.path}/{file_name}")
        local_path = os.path.abspath(
            os.path.join(SparkFiles.getRootDirectory(), file_name)
        )
        if not os.path.exists(local_path):
            temp_path = f"{local_path}.{uuid.uuid4().hex}"
            copy_files(
                f"{self.path}/{file_name}", temp_path, source_filesystem=self.files
            )
            os.replace(temp_path, local_path)
        return pa.memory_map(local_path)
