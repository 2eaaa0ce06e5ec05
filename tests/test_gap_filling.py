"""Gap-filled rows equal their SQL definition, and values worked out by hand."""

from __future__ import annotations

import pytest

from pavelab import presets as P
from pavelab.plans.gap_filling import GAP_FILLED_FEATURE_TABLE_SQL, build_gap_filled_feature_table, gap_filled_rows
from pavelab.plans.prepare import feature_table
from pavelab.sources import RAW_SCHEMAS
from sqlcheck import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_its_sql(spark, scale):
    folder = data_dir(scale)
    found = build_gap_filled_feature_table(spark, folder)
    assert_same_rows(found, duck(folder), GAP_FILLED_FEATURE_TABLE_SQL)
    keys = list(P.ROW_KEYS)
    assert feature_table(spark, folder).join(found, keys, "left_anti").count() == 0
    assert found.where("n_filled > 0").count() > 0


def test_gaps_are_filled_from_other_years(spark):
    def table(name, rows):
        return spark.createDataFrame(rows, RAW_SCHEMAS[name])

    # pavement 1 is surveyed in a year without records, 2 has no truck counts
    rutting = [(1, "Ohio", "113", c, "05/02/2004", 4.0) for c in (1, 1, 2)] + [(1, "Ohio", "113", 1, "05/02/2009", 5.0), (1, "Ohio", "113", 1, "06/02/2004", 5.0)]
    grid = [(9, 1, "0113", 0.0, 0.0, 0.0), (8, 1, "113 ", 0.0, 0.0, 0.0)]
    climate = {}
    for name, measures in P.CLIMATE_TABLES.items():
        types = [f.dataType.typeName() for f in RAW_SCHEMAS[name].fields[3:]]
        rows = [(cell, year, 5, *[v if t == "double" else int(v) for t in types]) for cell, year, v in [(9, 2002, 2.0), (8, 2002, 4.0), (9, 2003, 9.0), (9, 2003, 9.0)]]
        climate[name] = table(name, [*rows, (9, 2009, 5, *[7.0 if t == "double" else 7 for t in types])])
        assert len(measures) == len(types)
    traffic = [(1, "Ohio", "113", 1, year, *[n] * 10) for year, n in [(2002, 10), (2002, 10), (2002, 20), (2006, 35)]]
    found = gap_filled_rows(table("rutting", rutting), climate, table("grid_section", grid), table("traffic_annual", traffic)).collect()
    # weather: the mean of 3, 9 and 7; trucks: halfway between 15 and 35, and later the last count
    assert sorted((r.YEAR, r.PRECIPITATION, r.FREEZE_THAW, r.AADTT_VEH_CLASS_9_TREND, r.n_filled) for r in found) == [
        (2004, pytest.approx(19 / 3), pytest.approx(19 / 3), 25.0, 20)] * 2 + [(2009, 7.0, 7.0, 35.0, 10)]
