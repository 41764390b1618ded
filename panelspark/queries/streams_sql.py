"""DuckDB SQL equivalents of the final results of the jobs in ``streams``."""

from panelspark.queries.inputs_sql import COMMON_CTES, clean_name_sql

STREAM_REGION_PROFILES = f"""{COMMON_CTES}
SELECT * FROM profiles JOIN (SELECT geo_name_clean, count(*) AS panel_rows FROM matched GROUP BY 1)
USING (geo_name_clean)
"""

STREAM_GAP_FILL = f"""{COMMON_CTES}
SELECT src_order, measure, geo_name_clean, tahun, estimate, placement FROM estimates WHERE value IS NULL
"""

STREAM_REVISION_UPSERT = f"""{COMMON_CTES}
SELECT w.src_order, w.revision_id, w.issued_at, w.change_kind = 'delete' AS deleted,
       m.wilayah, m.geo_name, m.tahun, m.ipm, m.kemiskinan, m.provinsi, m.catatan
FROM winners w LEFT JOIN merged m USING (src_order)
"""

STREAM_NATIONAL_MEANS = f"""{COMMON_CTES}
SELECT tahun, count(*) AS panel_rows, avg(ipm) AS ipm_nasional, avg(kemiskinan) AS kemiskinan_nasional,
       tahun = max(tahun) OVER () AS is_latest
FROM revised_matched GROUP BY 1
"""

STREAM_TIER_SCORING = f"""{COMMON_CTES}
SELECT geo_name_clean, a.cluster, a.cluster_color, a.distance, b.cluster AS initial_cluster
FROM revised_scored a LEFT JOIN scored b USING (geo_name_clean)
"""

STREAM_DAILY_FEED_QUALITY = f"""{COMMON_CTES},
feed AS (
    SELECT DISTINCT *, coalesce(change_kind = 'upsert' AND tahun IS NOT NULL, false) AS is_upsert FROM panel_revisions
)
SELECT make_timestamp(epoch_us(issued_at))::DATE AS issue_day, count(*) AS revisions,
       count(*) FILTER (epoch_us(received_at) - epoch_us(issued_at) > 24 * 3600 * 1e6) AS late,
       count(*) FILTER (is_upsert) AS upserts, count(*) FILTER (change_kind = 'delete') AS deletes,
       revisions - upserts - deletes AS invalid,
       count(*) FILTER (is_upsert AND coalesce({clean_name_sql("geo_name")}, '') NOT IN (FROM shape_keys)) AS unmatched,
       count(*) FILTER (is_upsert AND NOT coalesce(isfinite(ipm) AND isfinite(kemiskinan), false)) AS incomplete
FROM feed GROUP BY 1
"""
