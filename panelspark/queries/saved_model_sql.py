"""DuckDB SQL equivalents of the queries in ``saved_model``."""

from panelspark.queries.inputs_sql import (
    COMMON_CTES,
    profile_columns_sql,
    score_profiles_sql,
)

SCORE_SAVED_MODEL = f"""{COMMON_CTES}
SELECT geo_name_clean, wilayah, cluster_raw, cluster, cluster_color, distance FROM scored
"""

SAVED_MODEL_DRIFT = f"""{COMMON_CTES},
members AS (
    SELECT cluster_raw, count(*) AS regions, avg(ipm_mean) AS ipm_mean, avg(kemiskinan_mean) AS kemiskinan_mean,
           avg(ipm_trend) AS ipm_trend, avg(kemiskinan_trend) AS kemiskinan_trend,
           row_number() OVER (ORDER BY avg(kemiskinan_mean) - avg(ipm_mean), min(geo_name_clean))::INT AS present_rank
    FROM scored WHERE cluster_raw IS NOT NULL GROUP BY 1
)
SELECT cluster_raw, cluster, coalesce(regions, 0) AS regions,
       m.ipm_mean, m.kemiskinan_mean, m.ipm_trend, m.kemiskinan_trend,
       sqrt(((m.ipm_mean - c.ipm_mean) / scales[1]) ** 2
            + ((m.kemiskinan_mean - c.kemiskinan_mean) / scales[2]) ** 2
            + ((m.ipm_trend - c.ipm_trend) / scales[3]) ** 2
            + ((m.kemiskinan_trend - c.kemiskinan_trend) / scales[4]) ** 2) AS centre_shift,
       present_rank
FROM centres c LEFT JOIN members m USING (cluster_raw)
"""

TIER_HISTORY = f"""{COMMON_CTES},
running AS (
    SELECT geo_name_clean, tahun, {profile_columns_sql("OVER (PARTITION BY geo_name_clean ORDER BY tahun)")}
    FROM matched QUALIFY row_number() OVER (PARTITION BY geo_name_clean, tahun) = 1
),
tiers AS ({score_profiles_sql("running", "geo_name_clean, tahun")})
SELECT geo_name_clean, tahun, ipm_mean, kemiskinan_mean, ipm_trend, kemiskinan_trend, cluster,
       lag(cluster) OVER (PARTITION BY geo_name_clean ORDER BY tahun) AS previous_cluster,
       coalesce(previous_cluster != cluster, false) AS moved
FROM tiers
"""

TIER_TRANSITIONS = f"""
SELECT tahun, previous_cluster, cluster, count(*) AS regions,
       count(*) / sum(count(*)) OVER (PARTITION BY tahun, previous_cluster) AS share
FROM ({TIER_HISTORY}) WHERE previous_cluster IS NOT NULL GROUP BY 1, 2, 3
"""

TIER_MIX_BY_PROVINCE = f"""{COMMON_CTES}
SELECT provinsi, cluster, count(*) AS regions, count(*) / sum(count(*)) OVER (PARTITION BY provinsi) AS province_share
FROM (SELECT geo_name_clean, coalesce(arg_min(provinsi, series_pos), '') AS provinsi FROM matched GROUP BY 1)
JOIN scored USING (geo_name_clean) GROUP BY 1, 2
"""

TIER_OUTLIERS = f"""{COMMON_CTES}
SELECT cluster, row_number() OVER (PARTITION BY cluster ORDER BY distance DESC, geo_name_clean)::INT AS list_pos,
       geo_name_clean, wilayah, distance,
       ['ipm_mean', 'kemiskinan_mean', 'ipm_trend', 'kemiskinan_trend'][list_position(sizes, list_max(sizes))]
           AS main_feature
FROM (SELECT *, [abs(part) FOR part IN offsets] AS sizes FROM scored WHERE distance IS NOT NULL)
QUALIFY list_pos <= 20
"""
