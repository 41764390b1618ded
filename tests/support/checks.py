"""Helpers for comparing results and inspecting query plans and metrics."""

import json
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence, ValuesView
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from panelspark.queries.inputs_sql import COMMON_CTES


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configs, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def expected(data_dir: str, select_sql: str) -> list[dict]:
    """Run a SELECT in DuckDB with the shared CTEs prepended and return its rows."""
    return run_sql(data_dir, f"{COMMON_CTES} {select_sql}").to_pylist()


def read_input_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(
    actual_rows: DataFrame | Iterable, expected_rows: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring row order.

    Rows may be tuples or dicts. If both sides are dicts, column names and column order must also match.
    """
    actual_rows, expected_rows = (
        records(actual_rows)
        if isinstance(actual_rows, DataFrame)
        else list(actual_rows)
    ), list(expected_rows)
    if (
        actual_rows
        and expected_rows
        and isinstance(actual_rows[0], dict)
        and isinstance(expected_rows[0], dict)
    ):
        assert list(actual_rows[0]) == list(expected_rows[0])
    actual_rows, expected_rows = (
        sorted(map(_values, rows), key=_sort_key)
        for rows in (actual_rows, expected_rows)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan, after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@dataclass
class QueryExecution:
    """Final physical plan and metrics of an executed Spark query."""

    plan: str = ""
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    rows_written: int = 0

    def scans(self, table: str) -> list[str]:
        """Return the read schema of each Parquet scan of ``table``."""
        tree, *nodes = self.plan.split("\n\n")
        scan_ids = re.findall(
            r"Scan parquet +\((\d+)\)", tree.split("== Initial Plan ==")[0]
        )
        scan_nodes = (
            node
            for scan_id in scan_ids
            for node in nodes
            if node.lstrip().startswith(f"({scan_id})")
        )
        return [
            node.partition("ReadSchema:")[2] for node in scan_nodes if table in node
        ]


@contextmanager
def executions(spark: SparkSession) -> Iterator[ValuesView[QueryExecution]]:
    """Capture the queries run in the block using an event log. The yielded view is only populated on exit."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    executions_by_id = defaultdict(QueryExecution)
    stage_to_execution_id = {}
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener_cls = jvm.org.apache.spark.scheduler.EventLoggingListener
        listener = listener_cls(
            "events", jvm.scala.Option.empty(), log_uri, conf, sc.hadoopConfiguration()
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield executions_by_id.values()
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = list(
            map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
        )

    for event in events:
        if "physicalPlanDescription" in event:
            executions_by_id[str(event["executionId"])].plan = event[
                "physicalPlanDescription"
            ]
        elif "Stage IDs" in event:
            stage_to_execution_id |= dict.fromkeys(
                event["Stage IDs"], event["Properties"].get("spark.sql.execution.id")
            )
        elif metrics := event.get("Task Metrics"):
            execution = executions_by_id[stage_to_execution_id.get(event["Stage ID"])]
            execution.rows_shuffled += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            execution.bytes_shuffled += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            execution.rows_written += metrics["Output Metrics"]["Records Written"]


def _values(row: dict | Sequence) -> tuple:
    return tuple(row.values() if isinstance(row, dict) else row)


def _sort_key(row: tuple) -> tuple:
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right, strict=True)
        )
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right
