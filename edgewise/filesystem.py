"""File operations that Spark's writers don't provide, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

from edgewise.errors import EdgewiseError


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that the pattern matches ``text`` literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", text)


class HadoopDirectory:
    """A directory accessed through the session's Hadoop configuration. File names are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._new_path = self._hadoop.Path
        self._system = self._new_path(location).getFileSystem(hadoop_conf)
        if self._system.getUri().getScheme() == "file":
            # Use the raw local file system to avoid writing hidden checksum files next to the output.
            self._system = self._hadoop.FileSystem.getLocal(hadoop_conf).getRaw()

    def _path(self, name: str):
        return self._new_path(f"{self.location}/{name}")

    def qualified_location(self) -> str:
        """Return the fully qualified URI (scheme and absolute path), as reported by Spark's file scans."""
        return self._system.makeQualified(self._path("")).toString().rstrip("/")

    def exists(self, name: str) -> bool:
        return self._system.exists(self._path(name))

    def is_file(self, name: str) -> bool:
        return (
            self.exists(name) and self._system.getFileStatus(self._path(name)).isFile()
        )

    def _glob(self, pattern: str):
        return self._system.globStatus(
            self._new_path(f"{escape_glob(self.location)}/{pattern}")
        )

    def count(self, pattern: str) -> int:
        """Count the paths matching a glob pattern. Unlike ``names``, this does not fetch them from the JVM."""
        matches = self._glob(pattern)
        return 0 if matches is None else len(matches)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob pattern."""
        depth = pattern.count("/") + 1
        paths = self._hadoop.FileUtil.stat2Paths(self._glob(pattern))
        locations = (
            [paths[k].toString() for k in range(len(paths))]
            if paths is not None
            else []
        )
        return sorted("/".join(location.split("/")[-depth:]) for location in locations)

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._system.create(self._path(name), False).close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._system.create(self._path(name), False)) as file:
            file.write(text.encode())

    def read_text(self, name: str) -> str:
        with closing(self._system.open(self._path(name))) as file:
            return bytes(file.readAllBytes()).decode()

    def claim(self, name: str) -> str:
        """Reserve an output path with a marker file and return it as safe to overwrite.

        The output directory may contain unrelated data, so an existing path without a marker is rejected.
        """
        marker = f"_outputs/{name}"
        if not self.exists(marker):
            if self.exists(name):
                raise EdgewiseError(
                    f"{self.location}/{name} exists and is not the output of an earlier run"
                )
            self.touch(marker)
        return f"{self.location}/{name}"

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Create a temporary staging subdirectory, yield its name, and delete it on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(name))
        try:
            yield name
        finally:
            self._system.delete(self._path(name), True)
