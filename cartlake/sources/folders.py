"""Path utilities for Spark's configured file system: HDFS, an object store or local disk."""

import hashlib
import json
import uuid
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession

from cartlake.session import new_scratch_path


def load_tag(load_id: str) -> str:
    """Hash a load ID into a tag that is safe to use in file names."""
    return "load-" + hashlib.sha256(load_id.encode()).hexdigest()[:20]


class Location:
    """A file or directory path, for metadata and small-file I/O only. Spark handles table data."""

    def __init__(
        self, spark: SparkSession, path: str, parent: "Location | None" = None
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._parent = parent

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}", self)

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @cached_property
    def uri(self) -> str:
        """The fully qualified URI, normalized for comparison."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def make_folder(self) -> None:
        if not self.exists():
            self._file_system.mkdirs(self._hadoop_path)

    def touch(self) -> None:
        """Create an empty file at this path if none exists."""
        self._file_system.createNewFile(self._hadoop_path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, excluding hidden ones that Spark ignores."""
        entries = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else []
        )
        if not entries:
            return []
        # Fetch the listing as one string, "{parent/a,parent/b}", to avoid a Py4J call per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        parent = paths[0].toString().rpartition("/")[0]
        names = f",{listing[1:-1]}".split(f",{parent}/")[1:]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def rename(self, target: "Location") -> None:
        """Move this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    def read_record(self, name: str) -> dict:
        """Read a small JSON file from this directory."""
        with closing(self._file_system.open((self / name)._hadoop_path)) as stream:
            return json.loads(stream.readAllBytes())

    def write_record(self, name: str, record: dict) -> None:
        """Atomically create a small JSON file in this directory."""
        self.write_file(name, json.dumps(record).encode())

    def write_file(self, name: str, content: bytes) -> None:
        """Atomically create a small file in this directory by renaming a temporary file."""
        temp_file = self / f"_{uuid.uuid4().hex}"
        with closing(self._file_system.create(temp_file._hadoop_path, False)) as stream:
            stream.write(content)
        temp_file.rename(self / name)

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(f"{self.path}/")

    @cached_property
    def _file_system(self):
        if self._parent:
            return self._parent._file_system
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


class ManagedFolder(Location):
    """A unique scratch directory created by this run. The library only deletes paths inside it."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_scratch_path(spark))
        self.make_folder()

    def remove(self, target: Location) -> None:
        if not target.uri.startswith(f"{self.uri}/"):
            raise ValueError(f"{target.path} was not made by this run.")
        self._file_system.delete(target._hadoop_path, True)
