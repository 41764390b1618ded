"""DuckDB SQL equivalents of the non-JSON queries in ``publishing``."""

from panelspark.queries.inputs_sql import COMMON_CTES, two_decimals_sql

PUBLISH_TIMESERIES = f"""{COMMON_CTES}
SELECT geo_name_clean, series_pos,
       first_value(matched.wilayah) OVER (PARTITION BY geo_name_clean ORDER BY series_pos) AS wilayah,
       tahun, {two_decimals_sql("ipm")} AS ipm, {two_decimals_sql("kemiskinan")} AS kemiskinan, cluster, cluster_color
FROM matched JOIN scored USING (geo_name_clean)
"""


def _extreme_value_sql(prefix: str, column: str, direction: str) -> str:
    top_row_sql = f"FROM profiles WHERE {column} IS NOT NULL ORDER BY {column} {direction}, geo_name_clean LIMIT 1"
    return f"(SELECT wilayah {top_row_sql}) AS {prefix}_nama, (SELECT {two_decimals_sql(column)} {top_row_sql}) AS {prefix}_nilai"


PUBLISH_SUMMARY_STATS = f"""{COMMON_CTES},
sizes AS (SELECT cluster, count(*) AS regions FROM scored GROUP BY 1)
SELECT (SELECT count(*) FROM profiles) AS total_wilayah, max(tahun) AS latest_year,
       {two_decimals_sql("avg(ipm)")} AS ipm_nasional, {two_decimals_sql("avg(kemiskinan)")} AS kemiskinan_nasional,
       {_extreme_value_sql("ipm_tertinggi", "ipm_latest", "DESC")},
       {_extreme_value_sql("ipm_terendah", "ipm_latest", "ASC")},
       {_extreme_value_sql("kemiskinan_tertinggi", "kemiskinan_latest", "DESC")},
       (SELECT coalesce(list(cluster ORDER BY regions DESC, cluster), []) FROM sizes) AS clusters,
       (SELECT coalesce(list(regions ORDER BY regions DESC), []) FROM sizes) AS cluster_counts,
       (SELECT coalesce(list(DISTINCT tahun ORDER BY tahun), []) FROM matched) AS years,
       ['#22c55e', '#3b82f6', '#f59e0b', '#ef4444'] AS colors
FROM matched WHERE tahun = (SELECT max(tahun) FROM matched)
"""
