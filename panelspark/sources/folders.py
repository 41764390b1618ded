"""Directories whose entries are committed atomically.

Each entry is written to a hidden staging path and then renamed. Like Spark's streaming checkpoints,
this requires a file system with atomic renames and a single writer at a time. Nothing is ever overwritten,
and only a job's own scratch folder is deleted. Partial output from an interrupted job is prefixed with
``_unfinished-`` and is ignored by all readers.
"""

import json
import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from panelspark.errors import PanelError
from panelspark.session import limit_listing_parallelism, get_shared_dir

log = logging.getLogger(__name__)

_GLOB_METACHAR_RE = re.compile(r"[\\*?\[\]{}]")


class Folder:
    """A directory on any file system that Spark can access. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str) -> "Folder":
        """Return a new, uniquely named folder under the cluster's shared directory."""
        return cls(
            spark, f"{get_shared_dir(spark)}/panelspark/{prefix}-{uuid.uuid4().hex}"
        )

    @classmethod
    def for_output(cls, spark: SparkSession, path: str | None, prefix: str) -> "Folder":
        """Return the output folder at ``path``, or a new one if no path is given, and log its location."""
        folder = cls(spark, path) if path else cls.fresh(spark, prefix)
        log.info("writing to %s", folder.path)
        return folder

    @classmethod
    @contextmanager
    def scratch(cls, spark: SparkSession, prefix: str) -> Iterator["Folder"]:
        """Yield a temporary folder for intermediate tables and delete it on exit."""
        folder = cls.fresh(spark, prefix)
        try:
            yield folder
        finally:
            folder._files.delete(folder._hadoop_path(folder.path), True)

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, self.path_of(name))

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the entry exists, which implies that it is fully committed."""
        return self._files.exists(self._hadoop_path(self.path_of(name)))

    def names(self) -> list[str]:
        """Return the sorted names of all committed entries."""
        dir_path = self._hadoop_path(self.path)
        entries = (
            self._files.listStatus(dir_path) if self._files.exists(dir_path) else ()
        )
        entry_names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def files_of(self, name: str) -> list[str]:
        """Return the paths of an entry's data files, relative to this folder, in read order."""

        def natural_sort_key(path: str) -> list:
            return [
                int(token) if i % 2 else token
                for i, token in enumerate(re.split(r"([0-9]+)", path))
            ]

        root = self._files.makeQualified(self._hadoop_path(self.path_of(name)))
        with limit_listing_parallelism(self.spark):
            scan_df = self.spark.read.text(
                _GLOB_METACHAR_RE.sub(r"\\\g<0>", root.toString()),
                recursiveFileLookup=True,
            )
        # Serialize the URIs to JSON to fetch them from the JVM in one Py4J call instead of one per file.
        to_json = (
            self.spark._jvm.com.fasterxml.jackson.databind.ObjectMapper().writeValueAsString
        )
        uris = json.loads(to_json(scan_df._jdf.inputFiles()))
        prefix_len = len(root.toUri().getPath())
        subpaths = (unquote(urlsplit(uri).path)[prefix_len:] for uri in uris)
        data_files = (
            name + path for path in subpaths if "/_" not in path and "/." not in path
        )
        return sorted(data_files, key=natural_sort_key)

    def move(self, name: str, target: "Folder") -> None:
        """Atomically move an entry to another folder on the same file system."""
        self._files.mkdirs(self._hadoop_path(target.path))
        source, destination = (
            self._hadoop_path(folder.path_of(name)) for folder in (self, target)
        )
        if target.has(name) or not self._files.rename(source, destination):
            raise PanelError(f"could not move {self.path_of(name)} to {target.path}")

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield a staging path and commit it as the new entry ``name`` if the block exits without an error."""
        if self.has(name):
            raise PanelError(f"{self.path_of(name)} exists already")
        staging_path = self.path_of(f"_unfinished-{uuid.uuid4().hex}")
        yield staging_path
        if self.has(name) or not self._files.rename(
            self._hadoop_path(staging_path), self._hadoop_path(self.path_of(name))
        ):
            raise PanelError(f"could not publish {staging_path} as {name}")

    def publish_table(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Atomically write a Parquet table and return a DataFrame that reads it back."""
        with self.publishing(name) as path:
            df.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(self.path_of(name))

    def publish_json(self, name: str, value: object) -> None:
        """Atomically write a small JSON file."""
        with self.publishing(name) as path, closing(
            self._files.create(self._hadoop_path(path), False)
        ) as stream:
            stream.write(json.dumps(value, ensure_ascii=False, indent=2).encode())

    def read_json(self, name: str) -> object:
        """Read a small JSON file."""
        with closing(self._files.open(self._hadoop_path(self.path_of(name)))) as stream:
            return json.loads(stream.readAllBytes())
