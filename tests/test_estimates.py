"""Test approximate aggregations against exact results computed in pure Python."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from rosterlens.plans.quality import approx_distinct_profile, approx_occupancy_quantiles
from tests.support import reference_id_set, reference_integer


@pytest.fixture(params=["messy_dir", "medium_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def events(data_dir):
    return pq.read_table(f"{data_dir}/timetable.parquet").to_pylist()


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, events):
    events_with_year = [row for row in events if row["rok"] is not None]
    estimates = approx_distinct_profile(spark, data_dir).collect()
    assert {row.rok for row in estimates} == {
        None,
        *(row["rok"] for row in events_with_year),
    }
    for year, *approx_counts in estimates:
        rows = [row for row in events_with_year if year in (None, row["rok"])]
        distinct_values = [
            {row["roak_idno"] for row in rows if row["roak_idno"]},
            {
                key
                for row in rows
                if None not in (key := (row["katedra"], row["predmet"]))
            },
            {
                idno
                for row in rows
                for idno in reference_id_set(row["vsichni_ucitele_ucit_idno"])
            },
        ]
        assert approx_counts == pytest.approx(
            list(map(len, distinct_values)), rel=0.05, abs=2
        )


def test_approx_quantile_rank_error_is_within_one_percent(spark, data_dir, events):
    occupancy_by_group = defaultdict(list)
    for row in events:
        students = reference_integer(row["obsazeni"])
        seats = reference_integer(row["kapacita_mistnosti"])
        if None not in (students, seats) and students >= 0 and seats > 0:
            occupancy_by_group[row["rok"], row["typ_akce_zkr"]].append(
                float(students) / float(seats)
            )

    estimates = approx_occupancy_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in estimates} == set(occupancy_by_group)
    for year, event_type, row_count, over_capacity_count, *quantiles in estimates:
        values = occupancy_by_group[year, event_type]
        assert (row_count, over_capacity_count) == (
            len(values),
            sum(value > 1 for value in values),
        )
        for probability, estimate in zip([0.5, 0.9, 0.99], quantiles):
            assert estimate in values
            assert sum(value < estimate for value in values) <= (
                probability + 0.01
            ) * len(values)
            assert sum(value <= estimate for value in values) >= (
                probability - 0.01
            ) * len(values)
