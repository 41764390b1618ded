"""DuckDB SQL equivalents of the queries in ``releases`` that do not fit a model."""

from panelspark.queries.inputs_sql import COMMON_CTES

PREPARE_PANEL_KEEP_GAPS = f"{COMMON_CTES} SELECT * FROM matched"

PREPARE_PANEL_IMPUTED = f"{COMMON_CTES} SELECT * FROM imputed"

INCOMPLETE_PROFILE_GATE = f"""{COMMON_CTES}
SELECT geo_name_clean, arg_min(wilayah, series_pos) AS wilayah, count(*) AS panel_rows,
       count(ipm) = 0 AS ipm_absent, count(kemiskinan) = 0 AS kemiskinan_absent
FROM matched GROUP BY 1 HAVING ipm_absent OR kemiskinan_absent
"""
