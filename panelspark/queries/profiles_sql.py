"""DuckDB SQL equivalents of the queries in ``profiles``."""

from panelspark.queries.inputs_sql import (
    COMMON_CTES,
    profile_columns_sql,
    normalize_name_sql,
)

REGION_PROFILES = f"{COMMON_CTES} SELECT * FROM profiles"

STANDARDIZED_FEATURES = f"{COMMON_CTES} SELECT * FROM points"

PROFILES_BY_REGION_KIND = f"""{COMMON_CTES}
SELECT geo_name_clean, starts_with({normalize_name_sql("geo_name")}, 'KOTA ') AS is_city, arg_min(wilayah, series_pos) AS wilayah,
       {profile_columns_sql()}, count(*) AS panel_rows
FROM matched GROUP BY 1, 2
"""

TOP_MOVERS = f"""{COMMON_CTES},
trends AS (
    SELECT measure, unnest(['best', 'worst']) AS direction, geo_name_clean, wilayah,
           if(measure = 'ipm', ipm_trend, kemiskinan_trend) AS trend
    FROM (SELECT geo_name_clean, measure FROM cells GROUP BY 1, 2 HAVING count(value) >= 2)
    JOIN profiles USING (geo_name_clean)
)
SELECT measure, direction,
       row_number() OVER (PARTITION BY measure, direction
                          ORDER BY if((measure = 'ipm') = (direction = 'best'), -trend, trend), geo_name_clean
       )::INT AS list_pos,
       geo_name_clean, wilayah, trend
FROM trends QUALIFY list_pos <= 10
"""
