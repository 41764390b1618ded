"""DuckDB common table expressions (CTEs) for the intermediate results shared by most jobs.

They are written for clarity and serve as an independent reference implementation of the jobs.
"""


def normalize_name_sql(name: str) -> str:
    """Return SQL that collapses whitespace in a name, trims it and converts it to upper case.

    The sharp s is replaced explicitly because DuckDB would not expand it to ``SS``.
    """
    return rf"upper(replace(trim(regexp_replace({name}, '[\s\p{{Z}}\x0b\x1c-\x1f\x85]+', ' ', 'g'), ' '), 'ß', 'SS'))"


def clean_name_sql(name: str) -> str:
    """Return SQL that normalises a name and strips its city or regency prefix."""
    return (
        rf"regexp_replace({normalize_name_sql(name)}, '^(KABUPATEN|KAB\.?|KOTA) ', '')"
    )


def two_decimals_sql(value: str) -> str:
    """Return SQL that rounds a value to two decimals, as displayed on the dashboard."""
    return f"printf('%.2f', {value})::DOUBLE"


def panel_ctes_sql(panel: str, prefix: str = "") -> str:
    """Return the ``keyed`` and ``matched`` CTEs for a raw panel, with ``prefix`` prepended to their names."""
    return f"""
{prefix}keyed AS (
    SELECT src_order, wilayah, geo_name, tahun,
           CASE WHEN isfinite(ipm) THEN ipm END AS ipm,
           CASE WHEN isfinite(kemiskinan) THEN kemiskinan END AS kemiskinan,
           provinsi, catatan, {clean_name_sql("wilayah")} AS wilayah_clean, {clean_name_sql("geo_name")} AS geo_name_clean
    FROM {panel}
),
{prefix}matched AS (
    SELECT *, row_number() OVER (PARTITION BY geo_name_clean ORDER BY tahun, src_order) AS series_pos
    FROM {prefix}keyed WHERE geo_name_clean IN (FROM shape_keys)
)"""


def profile_columns_sql(window: str = "") -> str:
    """Return SQL for the six profile statistics, as aggregates or window functions."""
    expressions = {}
    for name in ("ipm", "kemiskinan"):
        first, last = (
            f"{agg_func}({name}, series_pos) {window}"
            for agg_func in ("arg_min", "arg_max")
        )
        expressions[f"{name}_mean"] = f"avg({name}) {window}"
        expressions[f"{name}_latest"] = last
        expressions[f"{name}_trend"] = (
            f"coalesce(round_even(({last} - {first}) * 100, 0) / 100, 0)"
        )
    ordered_names = sorted(expressions, key=lambda name: name.endswith("_trend"))
    return ", ".join(f"{expressions[name]} AS {name}" for name in ordered_names)


def build_profiles_sql(table: str) -> str:
    """Return SQL that aggregates ``table`` into region profiles. The table must have a ``series_pos`` column."""
    return f"SELECT geo_name_clean, arg_min(wilayah, series_pos) AS wilayah, {profile_columns_sql()} FROM {table} GROUP BY 1"


def score_profiles_sql(profiles: str, partition_by: str = "geo_name_clean") -> str:
    """Return SQL that assigns each profile to its nearest saved centroid."""
    return f"""
    SELECT p.*, c.cluster_raw, c.tier_rank, coalesce(c.cluster, 'No Data') AS cluster,
           CASE WHEN c.cluster IS NULL THEN '#9ca3af' ELSE c.cluster_color END AS cluster_color,
           [(p.ipm_mean - c.ipm_mean) / c.scales[1], (p.kemiskinan_mean - c.kemiskinan_mean) / c.scales[2],
            (p.ipm_trend - c.ipm_trend) / c.scales[3], (p.kemiskinan_trend - c.kemiskinan_trend) / c.scales[4]
           ] AS offsets,
           sqrt(offsets[1] ** 2 + offsets[2] ** 2 + offsets[3] ** 2 + offsets[4] ** 2) AS distance
    FROM {profiles} p LEFT JOIN centres c ON p.ipm_mean IS NOT NULL AND p.kemiskinan_mean IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY distance, c.cluster_raw) = 1"""


COMMON_CTES = f"""
WITH RECURSIVE
properties AS (
    SELECT feature_pos, m.key AS property, m.type, m.value
    FROM boundary_features,
         json_each(CASE WHEN json_valid(properties_json) AND regexp_matches(properties_json, '^\\s*\\{{')
                        THEN properties_json ELSE '{{}}' END) m
    QUALIFY row_number() OVER (PARTITION BY feature_pos, m.key ORDER BY m.id DESC) = 1
),
texts AS (
    SELECT feature_pos, property, CASE WHEN type IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN value ->> '$' END AS text
    FROM properties
),
shapes AS (
    SELECT f.feature_pos, {clean_name_sql("n.text")} AS name_clean,
           CASE WHEN a.property IS NULL THEN name_clean ELSE {clean_name_sql("a.text")} END AS alt_name_clean,
           CASE WHEN s.property IS NULL THEN name_clean ELSE s.text END AS lookup_key
    FROM boundary_features f
    LEFT JOIN texts n ON n.feature_pos = f.feature_pos AND n.property = 'name'
    LEFT JOIN texts a ON a.feature_pos = f.feature_pos AND a.property = 'alt_name'
    LEFT JOIN texts s ON s.feature_pos = f.feature_pos AND s.property = 'name_clean'
),
shape_keys AS (SELECT DISTINCT name_clean FROM shapes WHERE name_clean != ''),
{panel_ctes_sql("region_panel")},
cells AS (
    SELECT src_order, geo_name_clean, tahun, series_pos,
           unnest(['ipm', 'kemiskinan']) AS measure, unnest([ipm, kemiskinan]) AS value
    FROM matched
),
estimates AS (
    SELECT c.*,
           coalesce((b.value - a.value) / (b.series_pos - a.series_pos) * (c.series_pos - a.series_pos) + a.value,
                    a.value, b.value) AS estimate,
           ['none', 'edge', 'inner'][1 + (a.value IS NOT NULL)::INT + (b.value IS NOT NULL)::INT] AS placement
    FROM cells c
    ASOF LEFT JOIN (FROM cells WHERE value IS NOT NULL) a
        ON a.geo_name_clean = c.geo_name_clean AND a.measure = c.measure AND a.series_pos < c.series_pos
    ASOF LEFT JOIN (FROM cells WHERE value IS NOT NULL) b
        ON b.geo_name_clean = c.geo_name_clean AND b.measure = c.measure AND b.series_pos > c.series_pos
),
medians AS (SELECT measure, median(coalesce(value, estimate)) AS fill_median FROM estimates GROUP BY 1),
fills AS (
    SELECT src_order,
           max(coalesce(value, estimate, fill_median)) FILTER (measure = 'ipm') AS ipm,
           max(coalesce(value, estimate, fill_median)) FILTER (measure = 'kemiskinan') AS kemiskinan
    FROM estimates JOIN medians USING (measure) GROUP BY 1
),
imputed AS (
    SELECT m.* REPLACE (f.ipm AS ipm, f.kemiskinan AS kemiskinan) FROM matched m JOIN fills f USING (src_order)
),
yearly AS (
    SELECT geo_name_clean, tahun, arg_max(ipm, src_order) AS ipm, arg_max(kemiskinan, src_order) AS kemiskinan,
           count(*) AS reports, count(DISTINCT ipm) > 1 OR count(DISTINCT kemiskinan) > 1 AS conflicting
    FROM matched GROUP BY 1, 2
),
figures AS (
    UNPIVOT (SELECT geo_name_clean, tahun, ipm, kemiskinan FROM yearly)
    ON ipm, kemiskinan INTO NAME measure VALUE figure
),
grid AS (
    SELECT geo_name_clean, unnest((SELECT list(DISTINCT tahun) FROM matched)) AS tahun
    FROM (SELECT DISTINCT geo_name_clean FROM matched)
),
profiles AS ({build_profiles_sql("matched")}),
points AS (
    SELECT geo_name_clean,
           coalesce((COLUMNS('(.*_(?:mean|trend))') - avg(COLUMNS('(.*_(?:mean|trend))')) OVER ())
                    / nullif(stddev_pop(COLUMNS('(.*_(?:mean|trend))')) OVER (), 0), 0) AS "\\1_z"
    FROM profiles WHERE ipm_mean IS NOT NULL AND kemiskinan_mean IS NOT NULL
),
centres AS (
    SELECT *, 'Klaster ' || tier_rank AS cluster,
           ['#22c55e', '#3b82f6', '#f59e0b', '#ef4444'][tier_rank] AS cluster_color,
           [coalesce(nullif(scale, 0), 1)
            FOR scale IN [ipm_mean_scale, kemiskinan_mean_scale, ipm_trend_scale, kemiskinan_trend_scale]] AS scales
    FROM (SELECT *, row_number() OVER (ORDER BY kemiskinan_mean - ipm_mean, cluster_raw) AS tier_rank FROM tier_model)
),
scored AS ({score_profiles_sql("profiles")}),
valid_revisions AS (
    SELECT DISTINCT * REPLACE (CASE WHEN isfinite(ipm) THEN ipm END AS ipm,
                               CASE WHEN isfinite(kemiskinan) THEN kemiskinan END AS kemiskinan)
    FROM panel_revisions WHERE change_kind = 'delete' OR (change_kind = 'upsert' AND tahun IS NOT NULL)
),
winners AS (
    FROM valid_revisions
    QUALIFY row_number() OVER (PARTITION BY src_order ORDER BY issued_at DESC, revision_id DESC) = 1
),
merged AS (
    SELECT * EXCLUDE (wilayah_clean, geo_name_clean), NULL::BIGINT AS revision_id
    FROM keyed ANTI JOIN winners USING (src_order)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_kind, issued_at, received_at) FROM winners WHERE change_kind = 'upsert'
),
{panel_ctes_sql("merged", "revised_")},
revised_profiles AS ({build_profiles_sql("revised_matched")}),
revised_scored AS ({score_profiles_sql("revised_profiles")})
"""
