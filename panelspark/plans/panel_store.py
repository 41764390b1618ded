"""Incremental updates of the stored panel and its derived profiles from batches of revisions."""

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, col, lit, when

from panelspark.columns import (
    REGION_KEY,
    SOURCE_ORDER,
    MEASURES,
    NAME,
    PROFILE_COLUMNS,
    REQUIRED_COLUMNS,
    YEAR,
)
from panelspark.operators.frames import union_all
from panelspark.operators.matching import filter_matched_regions, keyed
from panelspark.operators.profiles import profile_regions
from panelspark.operators.revisions import (
    invalid_revisions,
    drop_tombstones,
    filter_newer_revisions,
    get_baseline_versions,
    get_latest_revisions,
)
from panelspark.operators.skew import BitmapJoinFilter, split_skewed_groups
from panelspark.session import checkpoint, limit_scan_split_size
from panelspark.sources.folders import Folder
from panelspark.sources.stored_tables import AppendTable, AffectedKeys, UpsertTable


class PanelStore:
    """A versioned panel table. Version 0 is the initial load, and each batch of revisions is a later version.

    Deleted rows are kept as tombstones, so batches are idempotent and can be applied in any order.
    """

    def __init__(self, folder: Folder):
        self.table = UpsertTable(folder / "panel", [SOURCE_ORDER])
        self.quarantine = AppendTable(folder / "invalid_revisions")
        self._withdrawn = AppendTable(folder / "withdrawn")

    def load(self, panel: DataFrame) -> None:
        """Store the unrevised panel as version 0, unless that version already exists."""
        self.table.replace(0, get_baseline_versions(panel))

    def merge(self, version: int, revisions: DataFrame) -> None:
        """Upsert a batch as the given version, writing only changed rows. Invalid revisions are quarantined.

        The stored rows that the batch references are read once, and those it deletes or replaces are saved
        as pre-images for ``withdrawn``.
        """
        self.quarantine.append(version, invalid_revisions(revisions))
        if self.table.has(version):
            return
        updates = get_latest_revisions(revisions)
        if self.table.exists():
            updates = checkpoint(updates)
            existing = checkpoint(
                self.table.read(touched=AffectedKeys(updates.select(SOURCE_ORDER)))
            )
            updates = filter_newer_revisions(updates, existing)
            self._withdrawn.append(
                version,
                drop_tombstones(existing).join(updates, SOURCE_ORDER, "left_semi"),
            )
        self.table.upsert(version, updates)

    def backfill(self, version: int, revisions: DataFrame) -> None:
        """Upsert a batch that spans the whole panel. Unlike ``merge``, this saves no pre-images for ``withdrawn``.

        It runs as a single query plan and reads only the stored columns needed to determine which row is newer.
        """
        self.quarantine.append(version, invalid_revisions(revisions))
        updates = get_latest_revisions(revisions)
        self.table.upsert(
            version,
            (
                filter_newer_revisions(updates, self.table.read())
                if self.table.exists()
                else updates
            ),
        )

    def rows(self, version: int | None = None) -> DataFrame:
        """Return the panel as of a version, by default the latest."""
        return drop_tombstones(self.table.read(version))

    def added(self, version: int) -> DataFrame:
        """Return the rows that a version inserted or updated."""
        return drop_tombstones(self.table.changes(version))

    def withdrawn(self, version: int) -> DataFrame:
        """Return the pre-images of the rows deleted or updated in a version written by ``merge``."""
        return self._withdrawn.read(version)


class RevisedRegions:
    """Before and after profiles of the matched regions affected by revisions. No other region is profiled.

    Keys in the ``extra_key_dfs`` DataFrames are also treated as affected.
    """

    def __init__(
        self,
        panel: DataFrame,
        revisions: DataFrame,
        keys: DataFrame,
        *extra_key_dfs: DataFrame
    ):
        updates = checkpoint(
            get_latest_revisions(revisions).select(
                SOURCE_ORDER, "deleted", *REQUIRED_COLUMNS
            )
        )
        withdrawn = (
            BitmapJoinFilter(updates, [SOURCE_ORDER])
            .passed(panel)
            .join(updates, SOURCE_ORDER, "left_semi")
        )
        self._original = keyed(panel)
        self._added = keyed(drop_tombstones(updates))
        self._withdrawn = checkpoint(keyed(withdrawn).select(REGION_KEY, SOURCE_ORDER))
        changed_keys = union_all(
            df.select(REGION_KEY)
            for df in (self._withdrawn, self._added, *extra_key_dfs)
        )
        self._touched = checkpoint(
            filter_matched_regions(changed_keys.distinct(), keys)
        )

    @property
    def before(self) -> DataFrame:
        """One row per affected key with its profile before the revisions, or nulls if it had no rows."""
        return self._profiles("original", "withdrawn")

    @property
    def after(self) -> DataFrame:
        """One row per affected key with its profile after the revisions, or nulls if it has no rows left."""
        return self._profiles("original", "added")

    @cached_property
    def _rows(self) -> DataFrame:
        """The affected keys' rows, tagged with a ``state``. ``before`` and ``after`` share one shuffle by key.

        Each withdrawn row gets a ``notice`` marker row under the same key, which avoids a second shuffle
        of the panel by ``SOURCE_ORDER``.
        """
        sources = {
            "original": self._original,
            "added": self._added,
            "notice": self._withdrawn,
        }
        rows = union_all(
            source.withColumn("state", lit(state)) for state, source in sources.items()
        )
        split = split_skewed_groups(
            rows.select(REGION_KEY, SOURCE_ORDER, NAME, YEAR, *MEASURES, "state"),
            [REGION_KEY],
            [SOURCE_ORDER],
        )
        state = col("state")
        peer_window = split.within_block.rangeBetween(
            Window.currentRow, Window.currentRow
        )
        is_withdrawn = (state == "original") & bool_or(state == "notice").over(
            peer_window
        )
        prefiltered = replace(
            split, rows=BitmapJoinFilter(self._touched, [REGION_KEY]).passed(split.rows)
        )
        return prefiltered.join(self._touched).withColumn(
            "state", when(is_withdrawn, "withdrawn").otherwise(state)
        )

    def _profiles(self, *states: str) -> DataFrame:
        return self._touched.join(
            profile_regions(self._rows.filter(col("state").isin(*states))),
            REGION_KEY,
            "left",
        )


def refresh_profiles(
    folder: Folder,
    panel: DataFrame,
    revisions: DataFrame,
    keys: DataFrame,
    version: int = 1,
) -> DataFrame:
    """Incrementally refresh the stored profiles of ``panel`` from all ``revisions`` so far and return the table.

    The first call stores the profiles of the unrevised panel. The new version contains only the affected
    keys: their profiles are upserted and flagged ``refreshed``, or deleted if they have no rows left.
    """

    def to_table_schema(profiles: DataFrame, refreshed: bool) -> DataFrame:
        return profiles.select(
            *PROFILE_COLUMNS, "panel_rows", lit(refreshed).alias("refreshed")
        )

    table = UpsertTable(folder, [REGION_KEY])
    keys = checkpoint(keys)
    with limit_scan_split_size(folder.spark):
        table.replace(
            0,
            to_table_schema(
                filter_matched_regions(profile_regions(keyed(panel)), keys),
                refreshed=False,
            ),
        )
        # Recompute previously refreshed keys too: if an earlier upsert has been superseded, its key must drop that row.
        revised = RevisedRegions(
            panel, revisions, keys, table.read(version - 1).filter("refreshed")
        )
    table.upsert(
        version,
        to_table_schema(revised.after, refreshed=True),
        removed=col("panel_rows").isNull(),
    )
    return table.read()
