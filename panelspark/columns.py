"""Column names shared by all jobs.

The source columns are in Indonesian: ``wilayah`` is the region, ``tahun`` the year, ``provinsi`` the province,
``ipm`` the human development index and ``kemiskinan`` the poverty rate.
"""

NAME = "wilayah"
GEO_NAME = "geo_name"
YEAR = "tahun"
PROVINCE = "provinsi"
MEASURES = ("ipm", "kemiskinan")
REQUIRED_COLUMNS = (NAME, GEO_NAME, YEAR, *MEASURES)

# +1 if higher values are better, -1 if lower values are better.
MEASURE_DIRECTION = {"ipm": 1, "kemiskinan": -1}

# Join key between panel rows and map shapes: the cleaned name, which uniquely identifies a region.
REGION_KEY = "geo_name_clean"
CLEAN_NAME = "wilayah_clean"

# Unique position of a row in its source, of any orderable type. Breaks ties between rows with the same key and year.
SOURCE_ORDER = "src_order"
SERIES_ORDER = (YEAR, SOURCE_ORDER)
SERIES_POSITION = "series_pos"

METRIC_COLUMNS = (
    "ipm_mean",
    "ipm_latest",
    "kemiskinan_mean",
    "kemiskinan_latest",
    "ipm_trend",
    "kemiskinan_trend",
)
FEATURE_COLUMNS = ("ipm_mean", "kemiskinan_mean", "ipm_trend", "kemiskinan_trend")
PROFILE_COLUMNS = (REGION_KEY, NAME, *METRIC_COLUMNS)

CLUSTER_ID = "cluster_raw"
LABEL = "cluster"
COLOR = "cluster_color"
TIERED_PROFILE_COLUMNS = (*PROFILE_COLUMNS, LABEL, COLOR)
