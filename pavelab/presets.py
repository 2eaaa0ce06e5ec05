"""The pavement study as one configuration of the generic operators.

Column groups, state groups, feature lists and search grids live here so
that every job and test names them the same way.
"""

from __future__ import annotations

# Monthly climate tables and the measures each one carries.
CLIMATE_TABLES: dict[str, tuple[str, ...]] = {
    "humidity": ("REL_HUM_AVG_AVG",),
    "precipitation": ("PRECIPITATION", "EVAPORATION", "PRECIP_DAYS"),
    "solar": ("CLOUD_COVER_AVG", "SHORTWAVE_SURFACE_AVG"),
    "temperature": ("TEMP_AVG", "FREEZE_INDEX", "FREEZE_THAW"),
    "wind": ("WIND_VELOCITY_AVG",),
}

CLIMATE_KEYS = ("MERRA_ID", "YEAR", "MONTH")
SECTION_KEYS = ("STATE_CODE", "SHRP_ID")
SURVEY_MONTH_KEYS = ("STATE_CODE", "SHRP_ID", "YEAR", "MONTH")
TRAFFIC_KEYS = ("STATE_CODE", "SHRP_ID", "CONSTRUCTION_NO", "YEAR")
ROW_KEYS = ("STATE_CODE", "SHRP_ID", "CONSTRUCTION_NO", "YEAR", "MONTH")

TARGET = "MAX_MEAN_DEPTH_1_8"

ID_COLUMNS = ("STATE_CODE", "SHRP_ID", "CONSTRUCTION_NO", "YEAR", "MONTH", "STATE_CODE_EXP")

CLIMATE_FEATURES = tuple(m for ms in CLIMATE_TABLES.values() for m in ms)

# Average daily trucks of vehicle classes 4 to 13.
TRAFFIC_FEATURES = tuple(f"AADTT_VEH_CLASS_{k}_TREND" for k in range(4, 14))

FEATURES = CLIMATE_FEATURES + TRAFFIC_FEATURES

# The 21 profiled variables: the target first, then the 20 features.
PROFILED = (TARGET,) + FEATURES

FEATURE_TABLE_COLUMNS = ID_COLUMNS + (TARGET,) + FEATURES

# Features left in the linear model after removing the high-VIF ones
# (precipitation days, humidity, shortwave, temperature, evaporation and
# traffic classes 9, 11 and 12).
LINEAR_FEATURES = (
    "PRECIPITATION",
    "CLOUD_COVER_AVG",
    "FREEZE_INDEX",
    "FREEZE_THAW",
    "WIND_VELOCITY_AVG",
    "AADTT_VEH_CLASS_4_TREND",
    "AADTT_VEH_CLASS_5_TREND",
    "AADTT_VEH_CLASS_6_TREND",
    "AADTT_VEH_CLASS_7_TREND",
    "AADTT_VEH_CLASS_8_TREND",
    "AADTT_VEH_CLASS_10_TREND",
    "AADTT_VEH_CLASS_13_TREND",
)

# Region groups of US state names, matched exactly (case and spaces count).
MIDWEST_STATES = (
    "Illinois", "Indiana", "Iowa", "Kansas", "Michigan", "Minnesota",
    "Missouri", "Nebraska", "North Dakota", "Ohio", "South Dakota", "Wisconsin",
)
NORTHEAST_STATES = (
    "Maine", "New Hampshire", "Vermont", "Massachusetts", "Rhode Island",
    "Connecticut", "New York", "New Jersey", "Pennsylvania",
)
SOUTHERN_STATES = (
    "Alabama", "Arkansas", "Delaware", "Florida", "Georgia", "Kentucky",
    "Louisiana", "Maryland", "Mississippi", "North Carolina", "Oklahoma",
    "South Carolina", "Tennessee", "Texas", "Virginia", "West Virginia",
)
# An optional group.
WESTERN_STATES = (
    "Alaska", "Arizona", "California", "Colorado", "Hawaii", "Idaho", "Montana", "Nevada",
    "New Mexico", "Oregon", "Utah", "Washington", "Wyoming",
)

STUDY_STATES = SOUTHERN_STATES + NORTHEAST_STATES + MIDWEST_STATES
ALL_STATES = STUDY_STATES + WESTERN_STATES

# Daily and monthly vehicle-class counters.
DAILY_COUNTS = tuple(f"COUNT{k:02d}" for k in range(1, 21))
MONTHLY_COUNTS = tuple(f"CT_SUM_{k:02d}" for k in list(range(1, 14)) + [15])

# Portable split: md5 of '42|keys', bucket below 80 trains, five folds.
SPLIT_SEED = 42
TRAIN_BUCKETS = 80
N_FOLDS = 5

# Search grids, in the order the settings are numbered.
LINEAR_GRID = {
    "reg_param": (0.0, 0.01, 0.1, 0.3, 0.5),
    "elastic_net_param": (0.0, 0.5, 1.0),
}
TREE_GRID = {
    "max_depth": (5, 10, 15),
    "min_rows_per_leaf": (1, 2, 4),
    "min_gain": (0.0, 0.001, 0.01, 0.05),
    "max_bins": (32, 64),
}
FOREST_GRID = {
    "n_trees": (20, 100),
    "max_depth": (5, 10),
    "min_rows_per_leaf": (1, 4),
    "feature_subset": ("onethird", "sqrt"),
}
BOOSTED_GRID = {
    "max_depth": (3, 5),
    "n_rounds": (20, 50),
    "step_size": (0.1, 0.2),
}
MODEL_SEED = 42
