"""DuckDB SQL reference implementations of the ``gaps`` jobs."""

from panelspark.queries.inputs_sql import (
    COMMON_CTES,
    build_profiles_sql,
    score_profiles_sql,
)

MISSING_VALUE_AUDIT = f"""{COMMON_CTES}
SELECT measure, count(src_order) AS matched_rows, count(src_order) - count(value) AS missing_before,
       count(*) FILTER (value IS NULL AND placement = 'inner') AS interpolated,
       count(*) FILTER (value IS NULL AND placement = 'edge') AS edge_filled,
       count(fill_median) FILTER (value IS NULL AND placement = 'none') AS median_filled,
       count(src_order) FILTER (coalesce(value, estimate, fill_median) IS NULL) AS missing_after,
       fill_median
FROM (VALUES ('ipm'), ('kemiskinan')) AS measures (measure)
LEFT JOIN estimates USING (measure) LEFT JOIN medians USING (measure)
GROUP BY measure, fill_median
"""

IMPUTATION_BACKTEST = f"""{COMMON_CTES}
SELECT measure, placement, count(*) AS tested, avg(abs(estimate - value)) AS mean_abs_error,
       sqrt(avg((estimate - value) ** 2)) AS root_mean_square_error, max(abs(estimate - value)) AS max_abs_error
FROM estimates WHERE value IS NOT NULL AND placement != 'none' GROUP BY 1, 2
"""

IMPUTATION_IMPACT = f"""{COMMON_CTES},
filled_profiles AS ({build_profiles_sql("imputed")}),
filled AS ({score_profiles_sql("filled_profiles")})
SELECT geo_name_clean, missing_cells,
       scored.ipm_mean AS ipm_mean_kept, filled.ipm_mean AS ipm_mean_imputed,
       scored.kemiskinan_mean AS kemiskinan_mean_kept, filled.kemiskinan_mean AS kemiskinan_mean_imputed,
       scored.cluster AS cluster_kept, filled.cluster AS cluster_imputed,
       scored.cluster != filled.cluster AS tier_changed
FROM (SELECT geo_name_clean, count(*) AS missing_cells FROM cells WHERE value IS NULL GROUP BY 1)
JOIN scored USING (geo_name_clean) JOIN filled USING (geo_name_clean)
"""

YEAR_GAP_RUNS = f"""{COMMON_CTES},
slots AS (
    SELECT *, dense_rank() OVER (ORDER BY tahun) AS from_start, dense_rank() OVER (ORDER BY tahun DESC) AS from_end
    FROM (SELECT *, unnest(['ipm', 'kemiskinan']) AS measure FROM grid)
),
gaps AS (
    SELECT *, from_start - row_number() OVER (PARTITION BY geo_name_clean, measure ORDER BY tahun) AS run
    FROM slots ANTI JOIN figures USING (geo_name_clean, measure, tahun)
)
SELECT geo_name_clean, measure, min(tahun) AS first_year, max(tahun) AS last_year, count(*)::INT AS gap_years,
       CASE WHEN min(from_start) = 1 AND min(from_end) = 1 THEN 'whole' WHEN min(from_start) = 1 THEN 'leading'
            WHEN min(from_end) = 1 THEN 'trailing' ELSE 'inner' END AS placement
FROM gaps GROUP BY geo_name_clean, measure, run
"""

BALANCED_PANEL = f"""{COMMON_CTES},
slots AS (
    SELECT s.*, a.tahun IS NOT DISTINCT FROM s.tahun AS reported,
           coalesce(a.figure + (b.figure - a.figure) * (s.tahun - a.tahun) / (b.tahun - a.tahun),
                    a.figure, b.figure) AS figure
    FROM (SELECT *, unnest(['ipm', 'kemiskinan']) AS measure FROM grid) s
    ASOF LEFT JOIN figures a ON a.geo_name_clean = s.geo_name_clean AND a.measure = s.measure AND a.tahun <= s.tahun
    ASOF LEFT JOIN figures b ON b.geo_name_clean = s.geo_name_clean AND b.measure = s.measure AND b.tahun > s.tahun
)
SELECT geo_name_clean, tahun, i.figure AS ipm, k.figure AS kemiskinan,
       i.figure IS NOT NULL AND NOT i.reported AS ipm_filled,
       k.figure IS NOT NULL AND NOT k.reported AS kemiskinan_filled
FROM slots i JOIN slots k USING (geo_name_clean, tahun) WHERE i.measure = 'ipm' AND k.measure = 'kemiskinan'
"""
