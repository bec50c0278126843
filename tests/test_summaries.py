"""Test that estimates stay within their error bounds and that sampling is uniform and deterministic."""

import math
from itertools import groupby

import numpy as np
import pytest

from aneroid.analysis.sketches import stratified_sample
from aneroid.jobs.summaries import update_month_sketches
from aneroid.periods import Period
from aneroid.plans import summaries
from aneroid.plans.inputs import Inputs
from aneroid.warehouse.tables import OBSERVATIONS
from tests.support import (
    make_observation,
    collect_sorted_rows,
    run_duckdb_query,
    overwrite_table,
)


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    exact_sql = """-- uses: pressures, places
        SELECT region, year(obs_date) AS obs_year, count(*), list(slp)
        FROM pressures JOIN places USING (station) GROUP BY region, ROLLUP (obs_year)"""
    actual = collect_sorted_rows(summaries.approx_pressure_quantiles(spark, data_dir))
    expected = run_duckdb_query(exact_sql, data_dir)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for row, (*_, pressures) in zip(actual, expected):
        values = np.array(pressures)
        for quantile, estimate in zip((0.01, 0.5, 0.99), row[3:]):
            assert estimate in values
            assert (
                (values < estimate).mean() - 0.005
                <= quantile
                <= (values <= estimate).mean() + 0.005
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_sql = """-- uses: identified
        SELECT year(obs_date) AS obs_year, month(obs_date) AS obs_month, count(*),
            count(DISTINCT station), count(DISTINCT (station, obs_hour))
        FROM identified GROUP BY ROLLUP (obs_year, obs_month)"""
    actual = collect_sorted_rows(summaries.approx_station_hours(spark, data_dir))
    expected = run_duckdb_query(exact_sql, data_dir)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row[3:] == pytest.approx(expected_row[3:], rel=0.05, abs=2)


def test_updating_one_month_preserves_other_sketches(warehouse):
    overwrite_table(
        warehouse,
        OBSERVATIONS,
        [make_observation(1, "2024-08-01"), make_observation(2, "2024-09-01")],
    )
    update_month_sketches(warehouse)
    overwrite_table(
        warehouse,
        OBSERVATIONS,
        [make_observation(row_id, "2024-09-02", station="new") for row_id in (3, 4)],
    )
    assert collect_sorted_rows(update_month_sketches(warehouse, Period(2024, 9))) == [
        (None, None, 3, 2, 2),
        (2024, None, 3, 2, 2),
        (2024, 8, 1, 1, 1),
        (2024, 9, 2, 1, 1),
    ]


def test_samples_up_to_fifty_readings_uniformly_per_station_year(spark, data_dir):
    strata_sql = """-- uses: readings
        SELECT station, year(obs_date), list((id, obs_date, slp) ORDER BY obs_date, id) FROM readings GROUP BY ALL"""
    strata = {
        (station, year): stratum
        for station, year, stratum in run_duckdb_query(strata_sql, data_dir)
    }
    in_first_half = []
    for key, sample in groupby(
        collect_sorted_rows(summaries.sample_for_charts(spark, data_dir)),
        key=lambda row: row[:2],
    ):
        stratum, sample = strata.pop(key), list(sample)
        indices = [stratum.index(row[4:]) for row in sample]
        assert [row[2:4] for row in sample] == [
            (i + 1, len(stratum)) for i in range(min(50, len(stratum)))
        ]
        assert indices == sorted(set(indices))
        in_first_half += [
            index < len(stratum) / 2 for index in indices if len(stratum) > 100
        ]
    assert not strata
    assert np.mean(in_first_half) == pytest.approx(
        0.5, abs=0.01 + 2 / math.sqrt(len(in_first_half))
    )


def test_sample_does_not_depend_on_row_order(spark, awkward_dir):
    observations = Inputs(spark, awkward_dir).observations
    assert collect_sorted_rows(stratified_sample(observations)) == collect_sorted_rows(
        stratified_sample(observations.repartition(5))
    )
