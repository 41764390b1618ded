"""Spark session configuration and the shared directory for intermediate results."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, closing, contextmanager
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from panelspark.errors import PanelError

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_PACKAGE_ARCHIVE = "panelspark-code.zip"

# Without this, Spark treats a JSON object with duplicate keys as malformed instead of keeping the last value.
_REQUIRED_CONFS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def session_builder() -> SparkSession.Builder:
    """Return a session builder configured for these jobs. The caller sets the master and resource sizing."""
    return (
        SparkSession.builder.appName("panelspark")
        .config(map=_REQUIRED_CONFS)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Recording the Python call site of every expression makes building a plan four times slower.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the configs required for correct results to a session not created by ``session_builder``."""
    for key, value in _REQUIRED_CONFS.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def default_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the given configs, skipping any that are already set on the session."""
    unset_keys = [key for key in values if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilize the cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits partition discovery to one task per core instead of one per directory."""
    num_tasks = str(spark.sparkContext.defaultParallelism)
    return default_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}
    )


def limit_scan_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that keeps input splits small enough to sort or aggregate in memory.

    Panel rows are over ten times larger in memory than in Parquet, so a split of Spark's default size can spill.
    """
    return default_settings(spark, {"spark.sql.files.maxPartitionBytes": "16m"})


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise PanelError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="panelspark-"))
    return configured_dir or sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to executors so Python tasks can import it without installation. Later calls are no-ops."""
    sc = spark.sparkContext
    if any(path.endswith(_PACKAGE_ARCHIVE) for path in sc.listFiles):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(
            resources.files(__package__), __package__
        ):
            archive.writestr(name, source)
    archive_path = (
        f"{get_shared_dir(spark)}/panelspark/code-{uuid.uuid4().hex}/{_PACKAGE_ARCHIVE}"
    )
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(archive_path)
    with closing(
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).create(
            hadoop_path, False
        )
    ) as stream:
        stream.write(zip_buffer.getvalue())
    sc.addPyFile(archive_path)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
