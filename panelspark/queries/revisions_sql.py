"""DuckDB SQL equivalents of the queries in ``revisions``."""

from panelspark.queries.inputs_sql import COMMON_CTES, clean_name_sql

PANEL_REVISION_MERGE = f"{COMMON_CTES} SELECT * FROM merged"

PANEL_REVISION_HISTORY = f"""{COMMON_CTES},
events AS (
    SELECT *, lead(issued_at) OVER (PARTITION BY src_order ORDER BY issued_at NULLS FIRST, revision_id) AS valid_to
    FROM (FROM keyed UNION ALL BY NAME FROM valid_revisions)
)
SELECT src_order, row_number() OVER (PARTITION BY src_order ORDER BY issued_at NULLS FIRST, revision_id) AS version_no,
       revision_id, wilayah, geo_name, tahun, ipm, kemiskinan,
       issued_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM events WHERE change_kind IS DISTINCT FROM 'delete'
"""

PANEL_AS_OF = f"""{COMMON_CTES},
weeks AS (SELECT DISTINCT date_trunc('week', issued_at)::DATE AS week_start FROM valid_revisions),
weekly AS (
    SELECT week_start, e.*, {clean_name_sql("geo_name")} AS key
    FROM weeks JOIN (FROM keyed UNION ALL BY NAME FROM valid_revisions) e
        ON issued_at IS NULL OR issued_at < week_start + 7
    QUALIFY row_number() OVER (
        PARTITION BY week_start, src_order ORDER BY issued_at DESC NULLS LAST, revision_id DESC
    ) = 1
)
SELECT week_start, tahun, count(*) AS panel_rows, count(revision_id) AS revised_rows,
       count(name_clean) AS matched_rows, count(DISTINCT name_clean) AS regions,
       avg(ipm) FILTER (name_clean IS NOT NULL) AS ipm_nasional,
       avg(kemiskinan) FILTER (name_clean IS NOT NULL) AS kemiskinan_nasional
FROM weekly LEFT JOIN shape_keys ON name_clean = key
WHERE change_kind IS DISTINCT FROM 'delete' GROUP BY 1, 2
"""

REVISION_SIZE_REPORT = f"""{COMMON_CTES}
SELECT tahun, measure, count(*) AS revised_rows,
       count(later) FILTER (earlier IS NULL) AS supplied, count(earlier) FILTER (later IS NULL) AS withdrawn,
       count(*) FILTER (later != earlier) AS corrected,
       avg(later - earlier) FILTER (later != earlier) AS mean_correction,
       avg(abs(later - earlier)) FILTER (later != earlier) AS mean_abs_correction
FROM (
    SELECT k.tahun, unnest(['ipm', 'kemiskinan']) AS measure,
           unnest([k.ipm, k.kemiskinan]) AS earlier, unnest([m.ipm, m.kemiskinan]) AS later
    FROM keyed k SEMI JOIN winners USING (src_order) LEFT JOIN merged m USING (src_order)
)
GROUP BY 1, 2
"""

PROFILE_INCREMENTAL_REFRESH = f"""{COMMON_CTES},
touched AS (
    SELECT geo_name_clean FROM keyed SEMI JOIN winners USING (src_order)
    UNION
    SELECT {clean_name_sql("geo_name")} FROM winners WHERE change_kind = 'upsert'
)
SELECT *, coalesce(geo_name_clean IN (FROM touched), false) AS refreshed FROM revised_profiles
"""

RELEASE_TIER_CHANGES = f"""{COMMON_CTES}
SELECT geo_name_clean,
       CASE WHEN b.cluster IS NULL THEN 'added' WHEN a.cluster IS NULL THEN 'removed'
            WHEN a.cluster != b.cluster THEN 'tier_changed'
            WHEN a.ipm_latest IS DISTINCT FROM b.ipm_latest
              OR a.kemiskinan_latest IS DISTINCT FROM b.kemiskinan_latest THEN 'figures_changed' END AS outcome,
       b.cluster AS cluster_before, a.cluster AS cluster_after,
       b.ipm_latest AS ipm_latest_before, a.ipm_latest AS ipm_latest_after,
       b.kemiskinan_latest AS kemiskinan_latest_before, a.kemiskinan_latest AS kemiskinan_latest_after
FROM scored b FULL JOIN revised_scored a USING (geo_name_clean)
WHERE outcome IS NOT NULL
"""
