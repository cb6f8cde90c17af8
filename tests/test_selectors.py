"""A pairing selector returns exactly that pairing's slice of the all-pairings answer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitwall.functions.pairing import select_pairing
from pitwall.operators import serving
from pitwall.plans.build import Build
from pitwall.schemas import PAIRING
from pitwall.sources.tables import Tables
from tests.compare import spark_rows

RACE_QUERIES = [
    serving.race_stats,
    serving.race_h2h_cumulative,
    serving.places_gained_stats,
    serving.reliability_stats,
    serving.dnf_log,
    serving.race_position_gap,
]


@pytest.fixture(scope="module")
def build(spark, data_root):
    return Build(Tables(spark, f"{data_root}/sf0.001"))


@pytest.fixture(scope="module")
def some_pairing(build):
    row = build.mart_race_h2h.where(F.col("driver_1_code").isNotNull() & F.col("driver_2_code").isNotNull()).first()
    return {k: row[k] for k in PAIRING}


@pytest.mark.parametrize("query", RACE_QUERIES, ids=lambda q: q.__name__)
def test_selector_gives_the_pairing_slice(build, some_pairing, query):
    everything = query(build.mart_race_h2h)
    one = query(build.mart_race_h2h, some_pairing)
    assert spark_rows(one) == spark_rows(select_pairing(everything, some_pairing))
    assert one.count() > 0


def test_selector_needs_all_key_values(build):
    with pytest.raises(ValueError):
        serving.race_stats(build.mart_race_h2h, {"series_id": "x"})


def test_null_code_selector_matches_nothing(build, some_pairing):
    sel = dict(some_pairing, driver_1_code=None)
    assert serving.race_stats(build.mart_race_h2h, sel).count() == 0
