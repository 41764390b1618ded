"""Streaming jobs over the revision feed, whose records can arrive late, duplicated and out of order.

``shape_keys`` holds the distinct region keys that have a matching shape.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    expr,
    floor,
    lit,
    unix_micros,
    when,
)

from panelspark.columns import COLOR, REGION_KEY, LABEL, SOURCE_ORDER, MEASURES, YEAR
from panelspark.operators import exact_sums
from panelspark.operators.matching import filter_matched_regions, keyed
from panelspark.operators.profiles import profile_regions
from panelspark.operators.revisions import VERSION_COLUMNS, is_delete, is_upsert
from panelspark.operators.skew import LookupTable
from panelspark.operators.tier_model import TierModel
from panelspark.plans.panel_store import PanelStore
from panelspark.session import checkpoint
from panelspark.sources.folders import Folder
from panelspark.sources.stored_tables import AppendTable, AffectedKeys, UpsertTable
from panelspark.streaming.job import StatefulJob, StreamJob

_MICROS_PER_DAY = 86_400_000_000


class RevisionStream(StreamJob):
    """Maintains the latest revision of each revised row, including deletes, and quarantines invalid revisions."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.store = PanelStore(folder)

    def apply(self, batch: DataFrame, version: int) -> None:
        self.store.merge(version, batch)

    def result(self) -> DataFrame:
        return self.store.table.read()


class _RevisedPanelStream(RevisionStream):
    """Merges the feed into a column-pruned copy of the panel. Region names are normalized once, at ingestion."""

    _KEPT = (SOURCE_ORDER, REGION_KEY, YEAR, *MEASURES)

    def __init__(self, folder: Folder, panel: DataFrame, shape_keys: DataFrame):
        super().__init__(folder)
        self.panel = panel
        self.keys = LookupTable(shape_keys, [REGION_KEY])

    def initialize(self) -> None:
        if not self.store.table.has(0):
            self.store.load(keyed(self.panel).select(*self._KEPT))

    def updates(self, stream: DataFrame) -> DataFrame:
        return keyed(stream).select(*self._KEPT, *VERSION_COLUMNS, "change_kind")


class NationalMeansStream(_RevisedPanelStream):
    """Incrementally maintains yearly national means by adding and retracting only the rows that a batch changes."""

    def __init__(self, folder: Folder, panel: DataFrame, shape_keys: DataFrame):
        super().__init__(folder, panel, shape_keys)
        self.sums = UpsertTable(folder / "sums", [YEAR, "measure", "exponent"])
        self.means = UpsertTable(folder / "means", [YEAR])

    def initialize(self) -> None:
        super().initialize()
        if not self.means.has(0):
            self._publish(0, self._terms(self.store.rows(0), 1))

    def apply(self, batch: DataFrame, version: int) -> None:
        super().apply(batch, version)
        deltas = self._terms(self.store.added(version), 1), self._terms(
            self.store.withdrawn(version), -1
        )
        self._publish(version, self.sums.read(version - 1), *deltas)

    def result(self) -> DataFrame:
        return self.means.read()

    def _terms(self, df: DataFrame, sign: int) -> DataFrame:
        return exact_sums.terms(self.keys.join(df, [SOURCE_ORDER]), sign)

    def _publish(self, version: int, *terms: DataFrame) -> None:
        self.sums.replace(version, exact_sums.add(*terms))
        sums = self.sums.read(version)
        is_latest = col(YEAR) == sums.agg(F.max(YEAR)).scalar()
        self.means.replace(
            version, exact_sums.yearly_means(sums).withColumn("is_latest", is_latest)
        )


class TierScoringStream(_RevisedPanelStream):
    """Incrementally scores each region's tier with a saved model and logs every tier change.

    In the change log, a null ``previous_cluster`` marks a new region and a null ``cluster`` one with no rows left.
    Revisions look up rows by source line and profiles by region key, so a second copy is stored keyed by region.
    """

    def __init__(
        self, folder: Folder, panel: DataFrame, shape_keys: DataFrame, model: TierModel
    ):
        super().__init__(folder, panel, shape_keys)
        self.model = model
        self.series = UpsertTable(folder / "series", [REGION_KEY, SOURCE_ORDER])
        self.tiers = UpsertTable(folder / "tiers", [REGION_KEY])
        self.log = AppendTable(folder / "tier_changes")

    def initialize(self) -> None:
        super().initialize()
        if not self.tiers.has(0):
            self.series.replace(0, self.store.rows(0).select(*self._KEPT))
            profiles = filter_matched_regions(
                profile_regions(self.store.rows(0), labels=()), self.keys.table
            )
            self.tiers.replace(
                0,
                self.model.score(profiles).select(REGION_KEY, LABEL, COLOR, "distance"),
            )

    def apply(self, batch: DataFrame, version: int) -> None:
        super().apply(batch, version)
        added, retracted = (
            read(version).select(*self._KEPT)
            for read in (self.store.added, self.store.withdrawn)
        )
        deleted = retracted.select(REGION_KEY, SOURCE_ORDER).join(
            added, [REGION_KEY, SOURCE_ORDER], "left_anti"
        )
        self.series.upsert(
            version,
            added.unionByName(deleted, allowMissingColumns=True),
            removed=col(YEAR).isNull(),
        )

        affected = AffectedKeys(
            self.keys.join(added.union(retracted), [SOURCE_ORDER]).select(REGION_KEY)
        )
        profiles = profile_regions(self.series.read(version, affected), labels=())
        scored = self.model.score(affected.table.join(profiles, REGION_KEY, "left"))
        tier = when(col("panel_rows").isNotNull(), col(LABEL)).alias(LABEL)
        previous = self.tiers.read(version - 1, affected).select(
            REGION_KEY, col(LABEL).alias("previous_cluster")
        )
        compared = checkpoint(
            scored.select(REGION_KEY, tier, COLOR, "distance").join(
                previous, REGION_KEY, "left"
            )
        )

        self.tiers.upsert(
            version, compared.drop("previous_cluster"), removed=col(LABEL).isNull()
        )
        changed = compared.filter(~col(LABEL).eqNullSafe(col("previous_cluster")))
        self.log.append(version, changed.select(REGION_KEY, "previous_cluster", LABEL))

    def result(self) -> DataFrame:
        initial_tiers = self.tiers.read(0).select(
            REGION_KEY, col(LABEL).alias("initial_cluster")
        )
        return self.tiers.read().join(initial_tiers, REGION_KEY, "left")


class FeedQualityStream(StatefulJob):
    """Counts revisions per UTC issue date: total, late, per change kind, unmatched and incomplete."""

    def __init__(self, folder: Folder, shape_keys: DataFrame):
        super().__init__(folder)
        self.shapes = LookupTable(
            shape_keys.withColumn("has_shape", lit(True)), [REGION_KEY]
        )
        self.days = UpsertTable(folder / "days", ["issue_day"])

    def updates(self, stream: DataFrame) -> DataFrame:
        revisions = keyed(stream).select(
            "revision_id",
            "change_kind",
            "issued_at",
            "received_at",
            REGION_KEY,
            YEAR,
            *MEASURES,
        )
        return revisions.dropDuplicates(["revision_id"])

    def apply(self, batch: DataFrame, version: int) -> None:
        issued_micros = unix_micros("issued_at")
        day = date_from_unix_date(
            floor(issued_micros / _MICROS_PER_DAY).cast("int")
        ).alias("issue_day")
        metrics = {
            "revisions": lit(True),
            "late": unix_micros("received_at") - issued_micros > _MICROS_PER_DAY,
            "upserts": is_upsert(),
            "deletes": is_delete(),
            "invalid": ~is_upsert() & ~is_delete(),
            "unmatched": is_upsert() & col("has_shape").isNull(),
            "incomplete": is_upsert()
            & expr(" OR ".join(f"{name} IS NULL" for name in MEASURES)),
        }
        revisions = self.shapes.join(batch, ["revision_id"], "left")
        counts = revisions.groupBy(day).agg(
            *(count_if(condition).alias(name) for name, condition in metrics.items())
        )
        if version > 1:
            counts = checkpoint(counts)
            previous = self.days.read(version - 1).join(
                counts, "issue_day", "left_semi"
            )
            counts = (
                previous.unionByName(counts)
                .groupBy("issue_day")
                .agg(*(F.sum(name).alias(name) for name in metrics))
            )
        self.days.upsert(version, counts)

    def result(self) -> DataFrame:
        return self.days.read()
