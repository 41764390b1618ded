"""DuckDB SQL equivalents of the queries in ``years``."""

from panelspark.queries.inputs_sql import COMMON_CTES

ONE_ROW_PER_REGION_YEAR = f"{COMMON_CTES} SELECT * FROM yearly"

YEARLY_MEANS_ROLLUP = f"""{COMMON_CTES}
SELECT area_level, area AS provinsi, tahun, count(*) AS panel_rows, count(DISTINCT geo_name_clean) AS regions,
       avg(ipm) AS ipm_mean, avg(kemiskinan) AS kemiskinan_mean
FROM (SELECT *, unnest(['national', 'province']) AS area_level, unnest(['', coalesce(provinsi, '')]) AS area
      FROM matched)
GROUP BY 1, 2, 3
"""

YEARLY_RANKINGS = f"""{COMMON_CTES}
SELECT *, (1 + 5 * (national_rank - 1) // regions)::INT AS quintile
FROM (
    SELECT *,
           rank() OVER (PARTITION BY tahun, measure ORDER BY if(measure = 'ipm', -figure, figure)) AS national_rank,
           count(*) OVER (PARTITION BY tahun, measure) AS regions
    FROM figures
)
"""

YEAR_OVER_YEAR_CHANGES = f"""{COMMON_CTES}
SELECT *, avg(annual_change) OVER (PARTITION BY measure, tahun) AS national_change
FROM (
    SELECT f.geo_name_clean, f.measure, f.tahun, f.figure, p.tahun AS previous_year, p.figure AS previous_figure,
           (f.figure - p.figure) / (f.tahun - p.tahun) AS annual_change
    FROM figures f
    ASOF JOIN figures p ON p.geo_name_clean = f.geo_name_clean AND p.measure = f.measure AND p.tahun < f.tahun
)
"""

MEASURE_CORRELATION = f"""{COMMON_CTES},
pairs AS (
    SELECT *,
           rank() OVER (PARTITION BY tahun ORDER BY ipm)
               + (count(*) OVER (PARTITION BY tahun, ipm) - 1) / 2 AS ipm_rank,
           rank() OVER (PARTITION BY tahun ORDER BY kemiskinan)
               + (count(*) OVER (PARTITION BY tahun, kemiskinan) - 1) / 2 AS kemiskinan_rank
    FROM yearly WHERE ipm IS NOT NULL AND kemiskinan IS NOT NULL
)
SELECT tahun, count(ipm) AS regions,
       nullif(corr(ipm, kemiskinan), 'NaN') AS pearson, nullif(corr(ipm_rank, kemiskinan_rank), 'NaN') AS spearman
FROM (SELECT DISTINCT tahun FROM yearly) LEFT JOIN pairs USING (tahun) GROUP BY 1
"""

REGIONAL_INEQUALITY = f"""{COMMON_CTES}
SELECT tahun, measure, count(*) AS regions, avg(figure) AS mean, stddev_pop(figure) / nullif(mean, 0) AS variation,
       2 * sum(place * figure) / nullif(regions * sum(figure), 0) - (regions + 1) / regions AS gini
FROM (SELECT *, row_number() OVER (PARTITION BY tahun, measure ORDER BY figure) AS place FROM figures)
GROUP BY 1, 2
"""

REGION_TREND_FORECAST = f"""{COMMON_CTES},
lines AS (
    SELECT geo_name_clean, measure, count(*)::INT AS years_used,
           if(count(*) > 1, regr_slope(figure, tahun), 0) AS slope, avg(figure) - slope * avg(tahun) AS intercept,
           (SELECT max(tahun) + 1 FROM matched) AS forecast_year
    FROM figures GROUP BY 1, 2
)
SELECT geo_name_clean, measure, years_used, slope, forecast_year, intercept + slope * forecast_year AS forecast,
       sqrt(avg((figure - intercept - slope * tahun) ** 2)) AS fit_error
FROM figures JOIN lines USING (geo_name_clean, measure) GROUP BY ALL
"""
