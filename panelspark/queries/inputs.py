"""Intermediate results shared by most jobs."""

from functools import cached_property

from pyspark.sql import DataFrame

from panelspark.columns import FEATURE_COLUMNS, REGION_KEY, MEASURES, PROVINCE
from panelspark.operators.boundaries import boundary_keys
from panelspark.operators.matching import (
    filter_matched_regions,
    filter_matched_rows,
    build_key_summary,
    keyed,
)
from panelspark.operators.profiles import profile_regions
from panelspark.operators.scaling import Standardized, standardize
from panelspark.operators.series import build_series
from panelspark.operators.tier_model import TierModel
from panelspark.operators.yearly import deduplicate_by_year
from panelspark.session import checkpoint
from panelspark.sources.tables import Tables


class QueryInputs(Tables):
    """The tables in a data folder, plus views derived from the panel without imputation."""

    @cached_property
    def rows(self) -> DataFrame:
        """All panel rows with their join key."""
        return keyed(self.panel)

    @cached_property
    def keys(self) -> DataFrame:
        """The distinct join keys of the boundary features."""
        return boundary_keys(self.features)

    @cached_property
    def ledger(self) -> DataFrame:
        """A per-key summary of panel rows and boundary features."""
        return build_key_summary(self.rows, self.features)

    @cached_property
    def matched_rows(self) -> DataFrame:
        """The panel rows whose key matches a boundary feature."""
        return filter_matched_rows(self.rows, self.keys)

    @cached_property
    def series(self) -> DataFrame:
        """The matched rows with their series position and the previous and next non-null values."""
        return build_series(self.rows, self.keys, MEASURES)

    @cached_property
    def yearly(self) -> DataFrame:
        """One row per matched key and year."""
        return filter_matched_regions(deduplicate_by_year(self.rows), self.keys)

    @cached_property
    def profiles(self) -> DataFrame:
        """One profile per matched key."""
        return filter_matched_regions(profile_regions(self.rows), self.keys)

    @cached_property
    def provincial_profiles(self) -> DataFrame:
        """The profiles with each key's first non-null province instead of its name."""
        return filter_matched_regions(
            profile_regions(self.rows, labels=[PROVINCE]), self.keys
        )

    @cached_property
    def scaled(self) -> Standardized:
        """The standardised profile features."""
        return standardize(
            checkpoint(self.profiles.select(REGION_KEY, *FEATURE_COLUMNS))
        )

    @cached_property
    def model(self) -> TierModel:
        """The saved tier model."""
        return TierModel.from_table(self.tier_model)

    @cached_property
    def scored(self) -> DataFrame:
        """The profiles with the tier assigned by the saved model."""
        return self.model.score(self.profiles)
