"""Jobs compared with reference SQL over the small tables and the odd ones
(nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, data_dir, duck
from streetpulse.plans import  validation

FOLDERS = ["sf0.001", "odd"]


VALIDATION_CASES = [
    ("acceptance_bands", validation.acceptance_bands, validation.ACCEPTANCE_BANDS_SQL),
    ("expand_bands", validation.expand_bands, validation.EXPAND_BANDS_SQL),
    ("rollup_bands", validation.rollup_bands, validation.ROLLUP_BANDS_SQL),
    ("band_hit_rates", validation.band_hit_rates, validation.BAND_HIT_RATES_SQL),
    ("validation_score", validation.validation_score, validation.VALIDATION_SCORE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", VALIDATION_CASES, ids=[c[0] for c in VALIDATION_CASES])
def test_validation_chain_matches_reference_sql(spark, folder, name, job, sql):
    """The tallies overlap the stored runs only from sf0.01 on, so that folder is included."""
    tables = data_dir(folder)
    actual = job(spark, tables).toPandas()
    expected = duck(tables).sql(sql).df()
    assert_same_rows(actual, expected, rtol=1e-9, atol=1e-12)

