"""File operations for table storage on any file system that Spark supports."""

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._jvm_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}" if name else self.path

    def qualified(self, name: str = "") -> str:
        """Return the fully qualified path of an entry, including the file system scheme."""
        return self._files.makeQualified(self._at(name)).toString()

    def uri(self, name: str = "") -> str:
        """Return the fully qualified path as a URI that Arrow file systems accept."""
        hadoop_uri = self._files.makeQualified(self._at(name)).toUri().toASCIIString()
        return re.sub("^s3a:", "s3:", hadoop_uri)

    def _at(self, name: str):
        return self._jvm_path(self.child(name))

    def exists(self, name: str = "") -> bool:
        """Return whether an entry exists."""
        return self._files.exists(self._at(name))

    def is_file(self, name: str = "") -> bool:
        """Return whether an entry is a regular file."""
        return self._files.isFile(self._at(name))

    def list(self, name: str = "") -> list[str]:
        """List a subfolder's entries, excluding those Spark hides. Empty if it does not exist."""
        if not self.exists(name):
            return []
        # Join the paths in the JVM, since each Py4J call costs more than listing an entry.
        statuses = self._files.listStatus(self._at(name))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        names = (path.rpartition("/")[2] for path in joined_paths.split("\0") if path)
        return sorted(entry for entry in names if not entry.startswith(("_", ".")))

    def touch(self, name: str) -> None:
        """Create an empty file."""
        self._files.create(self._at(name), False).close()

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._at(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._files.mkdirs(self._at(name).getParent())
        if self.exists(name) or not self._files.rename(temp_path, self._at(name)):
            raise FileExistsError(self.child(name))

    def new_subfolder(self, prefix: str) -> "OwnFolder":
        """Return a handle to a uniquely named subfolder owned by this run."""
        return OwnFolder(self, f"{prefix}{uuid.uuid4().hex}")


class OwnFolder:
    """A folder created and written by this run. The library only deletes from such folders."""

    def __init__(self, parent: Folder, name: str) -> None:
        self._parent = parent
        self.name = name
        self.path = parent.child(name)

    def rename(self, entry: str, name: str) -> None:
        """Rename an entry within the folder."""
        src, dst = (self._parent._at(f"{self.name}/{x}") for x in (entry, name))
        if not self._parent._files.rename(src, dst):
            raise OSError(f"cannot rename {entry} in {self.path}")

    def delete(self, entry: str = "") -> None:
        """Recursively delete the folder, or one entry that this run wrote into it."""
        self._parent._files.delete(self._parent._at(f"{self.name}/{entry}"), True)
