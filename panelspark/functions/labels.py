"""Labels and map colours for the ranked tiers."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, get, lit

from panelspark.columns import COLOR, LABEL

NO_DATA = "No Data"

# Tier colours from best to worst: green, blue, amber, red.
TIER_COLORS = ("#22c55e", "#3b82f6", "#f59e0b", "#ef4444")
# The two colours used for regions without a tier.
GREY = "#9ca3af"
BLACK = "#000000"


@dataclass(frozen=True)
class Legend:
    """Maps ranks to display labels and colours. Rank 1 is the best tier, and a null rank maps to ``No Data``."""

    prefix: str = "Klaster"
    palette: tuple[str, ...] = TIER_COLORS
    no_data_color: str = GREY

    def label(self, rank: Column) -> Column:
        """Return the label for a rank, such as ``Klaster 1``."""
        return coalesce(
            concat(lit(f"{self.prefix} "), rank.cast("string")), lit(NO_DATA)
        )

    def color(self, rank: Column) -> Column:
        """Return the colour for a rank, or null if the rank exceeds the palette size."""
        colors = lit([self.no_data_color, *self.palette])
        return get(colors, coalesce(rank.cast("int"), lit(0)))

    def columns(self, rank: Column) -> dict[str, Column]:
        """Return the label and colour expressions, keyed by column name."""
        return {LABEL: self.label(rank), COLOR: self.color(rank)}

    def color_map(self) -> dict[str, str]:
        """Return a mapping from tier label to colour, best tier first, excluding ``No Data``."""
        return {
            f"{self.prefix} {rank}": color
            for rank, color in enumerate(self.palette, start=1)
        }
