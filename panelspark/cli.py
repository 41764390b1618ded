"""Build the datasets of a regional development dashboard, or run one of the ready-made jobs."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from panelspark import queries
from panelspark.errors import PanelError
from panelspark.plans.dashboard import build_dashboard
from panelspark.plans.ingest import (
    ingest_boundary_files,
    ingest_panel_csv,
    ingest_panel_files,
)
from panelspark.plans.prepare import prepare_panel
from panelspark.plans.release import (
    GAP_STRATEGIES,
    INCOMPLETE_STRATEGIES,
    Options,
    Release,
)
from panelspark.plans.segment import segment_regions
from panelspark.plans.shapes import Collections, FeatureTable, Shapes
from panelspark.session import session_builder
from panelspark.sources.csv_delivery import to_raw_panel
from panelspark.sources.folders import Folder
from panelspark.sources.tables import read_delivery


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. On failure, print an error naming the failed stage and return exit code 1."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("panelspark").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (PanelError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def get_builtin_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the jobs defined in ``panelspark.queries``, keyed by name."""
    module_names = (
        info.name
        for info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    )
    modules = [
        importlib.import_module(name)
        for name in module_names
        if not name.endswith("_sql")
    ]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build(arguments: argparse.Namespace) -> None:
    release = _create_release(arguments)
    build_dashboard(
        release, _load_panel(release, arguments), _load_shapes(release, arguments)
    )


def _prepare(arguments: argparse.Namespace) -> None:
    release = _create_release(arguments)
    prepare_panel(
        release,
        _load_panel(release, arguments),
        _load_shapes(release, arguments).features,
    )


def _segment(arguments: argparse.Namespace) -> None:
    release = _create_release(arguments)
    segment_regions(release, _load_shapes(release, arguments), arguments.processed)


def _run_job(arguments: argparse.Namespace) -> None:
    job = get_builtin_jobs()[arguments.name]
    job_kwargs = {"out": arguments.files} if arguments.files else {}
    if job_kwargs and "out" not in inspect.signature(job).parameters:
        raise PanelError(f"{arguments.name} writes no files of its own")
    result_df = job(session_builder().getOrCreate(), arguments.data, **job_kwargs)
    if arguments.out:
        result_df.write.parquet(arguments.out)
    else:
        result_df.show(truncate=40)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in get_builtin_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _create_release(arguments: argparse.Namespace) -> Release:
    options = Options(
        gaps=arguments.gaps,
        incomplete=arguments.incomplete,
        missing_token=arguments.missing_token,
        no_data_color=arguments.no_data_color,
        palette=tuple(arguments.palette),
        seed=arguments.seed,
    )
    release = Release(Folder(session_builder().getOrCreate(), arguments.out), options)
    if arguments.rebuild:
        release.start_over()
    return release


def _load_panel(release: Release, arguments: argparse.Namespace) -> DataFrame:
    spark, path = release.spark, arguments.panel
    if arguments.panel_format == "parquet":
        return spark.read.parquet(path)
    if arguments.panel_format == "delivery":
        return to_raw_panel(ingest_panel_files(release, read_delivery(spark, path)))
    return ingest_panel_csv(release, path)


def _load_shapes(release: Release, arguments: argparse.Namespace) -> Shapes:
    if arguments.shapes_format == "parquet":
        return FeatureTable(release.spark.read.parquet(arguments.shapes))
    return Collections(
        ingest_boundary_files(release, read_delivery(release.spark, arguments.shapes))
    )


def _build_parser() -> argparse.ArgumentParser:
    panel = argparse.ArgumentParser(add_help=False)
    panel.add_argument(
        "--panel", required=True, help="file, folder or glob of the raw panel"
    )
    panel.add_argument(
        "--panel-format",
        choices=["csv", "delivery", "parquet"],
        default="csv",
        help="with csv a broken file stops the run; of a delivery, bad files and lines are set aside",
    )
    panel.add_argument(
        "--rebuild",
        action="store_true",
        help="set the folder's outputs aside and make them anew",
    )

    defaults = Options()
    release = argparse.ArgumentParser(add_help=False)
    release.add_argument(
        "--shapes", required=True, help="file, folder or glob of the map shapes"
    )
    release.add_argument(
        "--shapes-format", choices=["geojson", "parquet"], default="geojson"
    )
    release.add_argument(
        "--out",
        required=True,
        help="release folder; stages that are done in it are skipped",
    )
    release.add_argument("--gaps", choices=GAP_STRATEGIES, default=defaults.gaps)
    release.add_argument(
        "--incomplete", choices=INCOMPLETE_STRATEGIES, default=defaults.incomplete
    )
    release.add_argument(
        "--missing-token",
        help="written for a missing number in the JSON outputs, instead of null",
    )
    release.add_argument("--no-data-color", default=defaults.no_data_color)
    release.add_argument(
        "--palette",
        nargs="+",
        default=defaults.palette,
        help="one colour per tier, best first",
    )
    release.add_argument("--seed", type=int, default=defaults.seed)

    parser = argparse.ArgumentParser(prog="panelspark", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command(
        "build", _build, "run both stages and write all five outputs", panel, release
    )
    add_command(
        "prepare",
        _prepare,
        "clean, match and treat gaps, and write the processed panel",
        panel,
        release,
    )
    segment = add_command(
        "segment",
        _segment,
        "tier a processed panel and write the four dashboard datasets",
        release,
    )
    segment.add_argument(
        "--processed", help="processed panel CSV, if not that of the release folder"
    )
    segment.set_defaults(rebuild=False)
    add_command("jobs", _list_jobs, "list the ready-made jobs")
    job = add_command("run", _run_job, "run a ready-made job on a folder of tables")
    job.add_argument("name", choices=get_builtin_jobs(), metavar="name")
    job.add_argument("--data", required=True, help="folder of the input tables")
    job.add_argument(
        "--out",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    job.add_argument(
        "--files",
        help="folder for the files that the job itself writes, such as a map or a model",
    )
    return parser
