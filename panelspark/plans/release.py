"""Releases: the output folder of one dashboard run, written stage by stage.

Each stage publishes one output atomically, so any output that exists is complete. A run skips completed
stages, so resuming uses the same call as the initial run. Each output records a fingerprint of its
inputs, and a run with different inputs is rejected unless it requests a rebuild. The manifest is written
last, and a release is complete only once it has one.
"""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from enum import Enum

from pyspark.sql import DataFrame

from panelspark.errors import StageError, StaleReleaseError
from panelspark.functions.labels import GREY, TIER_COLORS, Legend
from panelspark.operators.kmeans import KMeansConfig
from panelspark.operators.tiers import TieringConfig
from panelspark.session import limit_scan_split_size, configure_session
from panelspark.sources.folders import Folder
from panelspark.sources.manifest import MANIFEST_FILE, read_manifest, write_manifest
from panelspark.sources.tables import compute_fingerprint

log = logging.getLogger(__name__)

GAP_STRATEGIES = ("impute", "impute_approximately", "keep")
INCOMPLETE_STRATEGIES = ("label", "error")

_OPTIONS_FILE = "_options.json"
_REPORT_FILE = "_report.json"
_INPUTS_FILE = "_inputs.json"
_REBUILD_HINT = "rebuild the release, or choose a new folder"


@dataclass(frozen=True)
class Options:
    """Configuration for a release.

    ``gaps`` sets whether missing values are imputed (``impute``), imputed using an approximate median
    (``impute_approximately``) or left null (``keep``). An ``incomplete`` profile is labelled ``No Data``
    (``label``) or fails the run (``error``). ``missing_token`` is the placeholder for a missing number in the
    map and the time series; ``None`` writes null. The number of tiers is the number of colours in ``palette``.
    """

    gaps: str = "impute"
    incomplete: str = "label"
    missing_token: str | None = None
    no_data_color: str = GREY
    palette: tuple[str, ...] = TIER_COLORS
    seed: int = 42

    def __post_init__(self) -> None:
        if self.gaps not in GAP_STRATEGIES:
            raise ValueError(f"gaps must be one of {GAP_STRATEGIES}, not {self.gaps!r}")
        if self.incomplete not in INCOMPLETE_STRATEGIES:
            raise ValueError(
                f"incomplete must be one of {INCOMPLETE_STRATEGIES}, not {self.incomplete!r}"
            )

    @property
    def tiering(self) -> TieringConfig:
        """The k-means and legend configuration for the tiers."""
        legend = Legend(palette=self.palette, no_data_color=self.no_data_color)
        return TieringConfig(
            kmeans=KMeansConfig(k=len(self.palette), seed=self.seed), legend=legend
        )


class Stage(Enum):
    """Pipeline stages in execution order. Each value is the name of the stage's output."""

    INGEST_PANEL = "panel_lines"
    INGEST_BOUNDARIES = "boundary_parts"
    PREPARE = "dataset_processed"
    MODEL = "tier_model"
    SEGMENT = "cluster_summary"
    MAP = "all_kabkota_clustered"
    TIMESERIES = "timeseries"
    SUMMARY = "stats"

    def __str__(self) -> str:
        return self.name.lower()


# Stages whose outputs are published for the dashboard. The other outputs are intermediate.
_PUBLIC_STAGES = (
    Stage.PREPARE,
    Stage.SEGMENT,
    Stage.MAP,
    Stage.TIMESERIES,
    Stage.SUMMARY,
    Stage.MODEL,
)


class Release:
    """A release folder with its options.

    The ``before_publish`` hook is called when a stage's output is written but not yet visible. Raising from it
    leaves the output unpublished and aborts the run, which allows a final validation or a graceful shutdown.
    """

    def __init__(
        self,
        folder: Folder,
        options: Options | None = None,
        before_publish: Callable[[Stage], None] | None = None,
    ):
        self.folder = folder
        self.spark = configure_session(folder.spark)
        self.options = options or Options()
        self.before_publish = before_publish
        self._journal = folder / "_journal"

    def path_of(self, stage: Stage) -> str:
        """Return the stage's output path."""
        return self.folder.path_of(stage.value)

    def is_done(self, stage: Stage) -> bool:
        """Return whether the stage's output has been published."""
        return self.folder.has(stage.value)

    def run(
        self,
        stage: Stage,
        write: Callable[[str], dict | None],
        *inputs: DataFrame | str,
    ) -> None:
        """Call ``write`` with a staging path and publish its output and optional report. Skip a completed stage.

        ``inputs`` are the DataFrames or file paths that the stage reads from outside the release. Raises
        ``StaleReleaseError`` if they have changed since the stage completed.
        """
        self._hold_to_options()
        if self.is_done(stage):
            if (self.folder / stage.value).read_json(
                _INPUTS_FILE
            ) != self._fingerprints(inputs):
                raise StaleReleaseError(
                    f"{self.path_of(stage)} was made from other input; {_REBUILD_HINT}"
                )
            log.info("%s: done already", stage)
            return
        self._record(stage, "started")
        try:
            with self.folder.publishing(
                stage.value
            ) as staging_path, limit_scan_split_size(self.spark):
                fingerprints = self._fingerprints(inputs)
                report = write(staging_path)
                Folder(self.spark, staging_path).publish_json(
                    _INPUTS_FILE, fingerprints
                )
                if report is not None:
                    log.info("%s: %s", stage, report)
                    Folder(self.spark, staging_path).publish_json(_REPORT_FILE, report)
                if self.before_publish:
                    self.before_publish(stage)
        except Exception as error:
            self._record(stage, "failed", error=str(error))
            raise StageError(str(stage), error) from error
        self._record(stage, "finished")

    def finish(self) -> str:
        """Mark the release as complete by listing its outputs in the manifest, and return the manifest path."""
        outputs = [stage.value for stage in _PUBLIC_STAGES if self.is_done(stage)]
        if (
            not self.folder.has(MANIFEST_FILE)
            or list(read_manifest(self.folder)) != outputs
        ):
            self._withdraw(MANIFEST_FILE)
            write_manifest(self.folder, outputs)
        log.info("complete: %s", self.folder.path_of(MANIFEST_FILE))
        return self.folder.path_of(MANIFEST_FILE)

    def start_over(self) -> None:
        """Archive all outputs in a new folder under ``_superseded``, so that the next run rebuilds them.

        The manifest is moved first, then the stage outputs in reverse order. An interruption therefore leaves
        an incomplete release of the old input, never a mix of old and new.
        """
        self._withdraw(
            MANIFEST_FILE, *(stage.value for stage in reversed(Stage)), _OPTIONS_FILE
        )

    def report(self, stage: Stage) -> dict:
        """Read the report stored with a completed stage's output."""
        return (self.folder / stage.value).read_json(_REPORT_FILE)

    def journal(self) -> list[dict]:
        """Return all stage start, finish and failure events across all runs on this folder, oldest first."""
        return [self._journal.read_json(name) for name in self._journal.names()]

    def attempts(self, stage: Stage) -> int:
        """Return the number of times the stage has been started."""
        return sum(
            entry["stage"] == str(stage) and entry["status"] == "started"
            for entry in self.journal()
        )

    def _record(self, stage: Stage, status: str, **details: str) -> None:
        log.info("%s: %s", stage, status)
        entry = {
            "stage": str(stage),
            "status": status,
            "at": datetime.now(UTC).isoformat(),
            **details,
        }
        self._journal.publish_json(f"{len(self._journal.names()):06d}.json", entry)

    def _withdraw(self, *names: str) -> None:
        archive = self.folder / "_superseded"
        target = archive / f"{len(archive.names()):06d}"
        for name in filter(self.folder.has, names):
            self.folder.move(name, target)

    def _fingerprints(self, inputs: tuple[DataFrame | str, ...]) -> list[str]:
        return [
            compute_fingerprint(
                self.spark.read.text(source) if isinstance(source, str) else source
            )
            for source in inputs
        ]

    def _hold_to_options(self) -> None:
        requested_options = asdict(self.options) | {
            "palette": list(self.options.palette)
        }
        if not self.folder.has(_OPTIONS_FILE):
            self.folder.publish_json(_OPTIONS_FILE, requested_options)
        elif (
            stored_options := self.folder.read_json(_OPTIONS_FILE)
        ) != requested_options:
            raise StaleReleaseError(
                f"{self.folder.path} was begun with other options, {stored_options}; {_REBUILD_HINT}"
            )
