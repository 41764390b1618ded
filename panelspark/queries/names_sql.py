"""DuckDB SQL equivalents of the queries in ``names``."""

from panelspark.queries.inputs_sql import COMMON_CTES, normalize_name_sql

CLEAN_REGION_NAMES = (
    f"{COMMON_CTES} SELECT src_order, wilayah_clean, geo_name_clean FROM keyed"
)

CLEAN_FEATURE_NAMES = f"{COMMON_CTES} SELECT *, lookup_key IS DISTINCT FROM name_clean AS key_differs FROM shapes"

FEATURE_PROPERTY_INVENTORY = f"""{COMMON_CTES}
SELECT property,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(type) END AS json_type,
       count(*) AS features, min(feature_pos) AS first_feature,
       regexp_full_match(property, 'cluster|cluster_color|wilayah|(ipm|kemiskinan)_(mean|latest|trend)') AS overwritten
FROM properties GROUP BY ALL
"""

KEY_RECONCILIATION = f"""{COMMON_CTES}
SELECT coalesce(p.name, s.name) AS geo_name_clean,
       CASE WHEN s.name IS NULL THEN 'no_boundary' WHEN p.name IS NULL THEN 'no_data' ELSE 'matched' END AS status,
       coalesce(p.size, 0) AS panel_rows, coalesce(s.size, 0) AS features
FROM (SELECT coalesce(geo_name_clean, '') AS name, count(*) AS size FROM keyed GROUP BY 1) p
FULL JOIN (SELECT coalesce(name_clean, '') AS name, count(*) AS size FROM shapes GROUP BY 1) s
    ON nullif(p.name, '') = s.name
"""

UNMATCHED_KEY_SAMPLE = f"""{COMMON_CTES}
SELECT row_number() OVER (ORDER BY geo_name_clean)::INT AS list_pos, geo_name_clean
FROM (SELECT geo_name_clean FROM keyed WHERE geo_name_clean IS NOT NULL EXCEPT FROM shape_keys)
QUALIFY list_pos <= 10
"""

MATCH_COUNTS = f"""{COMMON_CTES}
SELECT count(*) AS panel_rows, count(DISTINCT wilayah) AS display_names,
       (SELECT count(*) FROM shapes) AS features,
       (SELECT count(*) FROM shape_keys) AS boundary_keys,
       (SELECT count(DISTINCT geo_name_clean) FROM matched) AS matched_keys,
       (SELECT count(*) FROM (SELECT geo_name_clean FROM keyed EXCEPT FROM shape_keys)) AS unmatched_keys,
       (SELECT count(*) FROM matched) AS matched_rows
FROM keyed
"""

KEY_COLLISIONS = rf"""{COMMON_CTES}
SELECT geo_name_clean, count(*) AS panel_rows,
       count(*) FILTER (starts_with({normalize_name_sql("geo_name")}, 'KOTA ')) AS city_rows,
       count(*) FILTER (regexp_matches({normalize_name_sql("geo_name")}, '^(KABUPATEN|KAB\.?) ')) AS regency_rows,
       count(DISTINCT nullif(wilayah_clean, '')) AS display_names
FROM keyed WHERE geo_name_clean != '' GROUP BY 1
HAVING (city_rows > 0 AND regency_rows > 0) OR display_names > 1
"""

ALT_NAME_MATCHES = f"""{COMMON_CTES}
SELECT geo_name_clean, panel_rows, count(DISTINCT name_clean) AS candidates,
       CASE candidates WHEN 0 THEN 'unmatched' WHEN 1 THEN 'recovered' ELSE 'ambiguous' END AS status,
       CASE WHEN candidates = 1 THEN min(name_clean) END AS boundary_key
FROM (SELECT geo_name_clean, count(*) AS panel_rows FROM keyed GROUP BY 1)
LEFT JOIN shapes ON alt_name_clean = geo_name_clean AND name_clean != ''
WHERE geo_name_clean != '' AND geo_name_clean NOT IN (FROM shape_keys)
GROUP BY 1, 2
"""

ALIAS_GROUPS = f"""{COMMON_CTES},
links AS (
    SELECT name_clean AS one, alt_name_clean AS other FROM shapes UNION SELECT alt_name_clean, name_clean FROM shapes
),
reach AS (
    SELECT one AS name, one AS reached FROM links WHERE one != ''
    UNION
    SELECT name, other FROM reach JOIN links ON one = reached AND other != ''
)
SELECT name, min(reached) AS group_name, count(*) AS group_size,
       coalesce(sum(panel_rows), 0)::BIGINT AS group_panel_rows
FROM reach LEFT JOIN (SELECT geo_name_clean AS reached, count(*) AS panel_rows FROM keyed GROUP BY 1) USING (reached)
GROUP BY 1
"""
