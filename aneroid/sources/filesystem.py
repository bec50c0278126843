"""Directory operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import re
import uuid

from pyspark import SparkContext
from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession | SparkContext, path: str) -> None:
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def child(self, name: str) -> "Folder":
        """Return the subfolder with the given name."""
        return Folder(self._spark, f"{self.path}/{name}")

    def resolve(self, path: str) -> str:
        """Resolve a relative path against this folder. Paths with a scheme are returned unchanged."""
        return path if ":" in path else f"{self.path}/{path}"

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._files.exists(self._location)

    def holds(self, name: str) -> bool:
        """Return whether this folder contains a file or subfolder with the given name."""
        return self._files.exists(self._new_path(self._location, name))

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._files.getContentSummary(self._location).getLength()

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subfolders."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(self._location)
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def files(self) -> list[str]:
        """List all files recursively as sorted relative paths. Spark's own listing omits empty and hidden files."""
        jvm = self._spark._jvm
        file_paths = []
        pending_dirs = [self._location] if self.exists() else []
        to_paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        wrap = getattr(jvm, "scala.Predef").genericWrapArray
        while pending_dirs:
            # Fetch each listing as one string to limit JVM round trips. Only query entries not marked as files.
            statuses = self._files.listStatus(pending_dirs.pop())
            paths, descriptions = (
                wrap(array).mkString("\0").split("\0")
                for array in (to_paths(statuses), statuses)
            )
            for index, (path, description) in enumerate(
                zip(filter(None, paths), descriptions)
            ):
                if (
                    f"{path}; isDirectory=false;" in description
                    or not statuses[index].isDirectory()
                ):
                    file_paths.append(path.removeprefix(self.path).lstrip("/"))
                else:
                    pending_dirs.append(statuses[index].getPath())
        return sorted(file_paths)

    def pattern(self, name: str) -> str:
        """Return the full path of a file or subfolder, with glob characters escaped so readers match it literally."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f"{self.path}/{name}")

    def copy_file(self, name: str, target: "Folder", new_name: str) -> None:
        """Copy a file from this folder to `target` as `new_name`."""
        copy_args = self._files, self._new_path(f"{self.path}/{name}"), target._files
        copy = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(
            *copy_args,
            self._new_path(f"{target.path}/{new_name}"),
            False,
            self._files.getConf(),
        )

    def move_to(self, target: "Folder") -> None:
        """Rename this folder to `target`, which must not exist yet."""
        self._files.mkdirs(target._location.getParent())
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._new_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Atomically create a small text file. Return False, changing nothing, if the name already exists."""
        temp_path = self._new_path(self._location, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self.holds(name) and self._files.rename(
            temp_path, self._new_path(self._location, name)
        ):
            return True
        self._files.delete(temp_path, False)
        return False


class NewFolder(Folder):
    """A folder with a unique generated name. Only this run can have written to it, so it is safe to delete."""

    def __init__(
        self, spark: SparkSession | SparkContext, parent: str, prefix: str = ""
    ) -> None:
        super().__init__(spark, f"{parent}/{prefix}{uuid.uuid4().hex}")

    def remove(self, subfolder: str | None = None) -> None:
        """Recursively delete this folder, or only the given immediate subfolder."""
        self._files.delete(
            self._new_path(self._location, subfolder) if subfolder else self._location,
            True,
        )


class TemporaryFolder(NewFolder):
    """A uniquely named folder that is created immediately and deleted on `close` or application exit."""

    def __init__(
        self, spark: SparkSession | SparkContext, parent: str, prefix: str
    ) -> None:
        super().__init__(spark, parent, f"{prefix}-")
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def close(self) -> None:
        """Delete the folder immediately."""
        self.remove()
        self._files.cancelDeleteOnExit(self._location)
