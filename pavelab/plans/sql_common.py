"""Defining SQL shared by the preparation checks.

These texts state, in plain SQL over the raw tables (registered as views
under their own names), what the preparation jobs compute. They follow the
outer-join definition literally, so comparing them with the jobs also checks
the inner-join rewrite of the complete plan. They run in DuckDB.
"""

from __future__ import annotations

from pavelab import presets as P


def _quote(names) -> str:
    return ", ".join("'" + n + "'" for n in names)


def norm_sql(col: str) -> str:
    """SQL form of ``normalize_id``: trim spaces and tabs, pad 1-3 chars."""
    t = f"trim({col}, ' ' || chr(9))"
    return (
        f"CASE WHEN length({t}) = 0 THEN NULL "
        f"WHEN length({t}) < 4 THEN lpad({t}, 4, '0') ELSE {t} END"
    )


def date_sql(col: str) -> str:
    """SQL form of ``parse_strict_date``."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({col}, '%m/%d/%Y') AS DATE) END"
    )


STUDY_STATES_SQL = _quote(P.STUDY_STATES)
ALL_STATES_SQL = _quote(P.ALL_STATES)

_CLIMATE_SELECT = ", ".join(
    f"{t[0]}.{m}" for t, ms in P.CLIMATE_TABLES.items() for m in ms
)
_CLIMATE_JOINS = "\n".join(
    f"  LEFT JOIN {t} {t[0]} ON {t[0]}.MERRA_ID = k.MERRA_ID AND {t[0]}.YEAR = k.YEAR "
    f"AND {t[0]}.MONTH = k.MONTH"
    for t in P.CLIMATE_TABLES
)
_KEY_UNION = "\n  UNION ".join(f"SELECT MERRA_ID, YEAR, MONTH FROM {t}" for t in P.CLIMATE_TABLES)
_TRAFFIC = ", ".join(P.TRAFFIC_FEATURES)
_FT_COLS = ", ".join(P.FEATURE_TABLE_COLUMNS)
_DOUBLE_COLS = (
    P.TARGET, "REL_HUM_AVG_AVG", "PRECIPITATION", "EVAPORATION", "CLOUD_COVER_AVG",
    "SHORTWAVE_SURFACE_AVG", "TEMP_AVG", "FREEZE_INDEX", "WIND_VELOCITY_AVG",
)
_COMPLETE = " AND ".join(
    [f"{c} IS NOT NULL" for c in P.FEATURE_TABLE_COLUMNS] + [f"NOT isnan({c})" for c in _DOUBLE_COLS]
)


def prep_ctes(states_sql: str) -> str:
    """CTEs: merged climate, section climate, enriched rows and feature table."""
    return f"""WITH
climate_keys AS (
  {_KEY_UNION}),
merged_climate AS (
  SELECT k.MERRA_ID, k.YEAR, k.MONTH, {_CLIMATE_SELECT}
  FROM climate_keys k
{_CLIMATE_JOINS}),
bridge AS (
  SELECT MERRA_ID, STATE_CODE, {norm_sql('SHRP_ID')} AS SHRP_ID, ELEVATION, LATITUDE, LONGITUDE
  FROM grid_section),
section_climate AS (
  SELECT c.*, b.STATE_CODE, b.SHRP_ID, b.ELEVATION, b.LATITUDE, b.LONGITUDE
  FROM merged_climate c LEFT JOIN bridge b ON b.MERRA_ID = c.MERRA_ID),
typed_surveys AS (
  SELECT STATE_CODE, STATE_CODE_EXP, {norm_sql('SHRP_ID')} AS SHRP_ID, CONSTRUCTION_NO,
         {date_sql('SURVEY_DATE')} AS SURVEY_DATE, SURVEY_DATE AS RAW_DATE, {P.TARGET}
  FROM rutting),
region AS (
  SELECT STATE_CODE, STATE_CODE_EXP, SHRP_ID, CONSTRUCTION_NO, RAW_DATE,
         CAST(year(SURVEY_DATE) AS INTEGER) AS YEAR, CAST(month(SURVEY_DATE) AS INTEGER) AS MONTH,
         {P.TARGET}
  FROM typed_surveys WHERE STATE_CODE_EXP IN ({states_sql})),
traffic AS (
  SELECT STATE_CODE, {norm_sql('SHRP_ID')} AS SHRP_ID, CONSTRUCTION_NO, YEAR, {_TRAFFIC}
  FROM traffic_annual),
with_climate AS (
  SELECT r.*, {", ".join("sc." + c for c in P.CLIMATE_FEATURES)}
  FROM region r LEFT JOIN section_climate sc
    ON sc.STATE_CODE = r.STATE_CODE AND sc.SHRP_ID = r.SHRP_ID
   AND sc.YEAR = r.YEAR AND sc.MONTH = r.MONTH),
with_traffic AS (
  SELECT w.*, {", ".join("t." + c for c in P.TRAFFIC_FEATURES)}
  FROM with_climate w LEFT JOIN traffic t
    ON t.STATE_CODE = w.STATE_CODE AND t.SHRP_ID = w.SHRP_ID
   AND t.CONSTRUCTION_NO = w.CONSTRUCTION_NO AND t.YEAR = w.YEAR),
enriched AS (SELECT {_FT_COLS} FROM with_traffic),
feature_table AS (SELECT * FROM enriched WHERE {_COMPLETE}),
split_rows AS (
  SELECT *, md5(concat_ws('|', '42', STATE_CODE, SHRP_ID, CONSTRUCTION_NO, YEAR, MONTH)) AS h
  FROM feature_table),
labelled AS (
  SELECT *, CAST(CAST(('0x' || substr(h, 1, 8)) AS BIGINT) % 100 AS INTEGER) AS bucket,
         CAST(CAST(('0x' || substr(h, 9, 8)) AS BIGINT) % 5 AS INTEGER) AS fold
  FROM split_rows),
train AS (SELECT * FROM labelled WHERE bucket < 80),
test AS (SELECT * FROM labelled WHERE bucket >= 80)
"""


PREP_CTES = prep_ctes(STUDY_STATES_SQL)
ALL_STATES_CTES = prep_ctes(ALL_STATES_SQL)
FT_COLUMNS_SQL = _FT_COLS
