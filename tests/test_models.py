"""Tests for model accuracy on held-out data, label leakage and handling of malformed rows."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from rosterlens.plans.predictions import (
    forecast_enrolment,
    predict_event_type,
    suggest_teachers,
)
from rosterlens.schema import (
    COURSE_COLUMNS,
    COURSE_KEY,
    EVENT_TEACHERS,
    ROLES,
    STAFF_LISTS,
)
from tests.support import to_multiset, course, event, reference_id_set, write_tables

EVENT_TYPES = [role.event_type for role in ROLES]


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_modified_2024_timetable(data_dir, folder, get_overrides):
    rows = (
        r | get_overrides(r) if r["rok"] == "2024" else r
        for r in read_table_rows(data_dir, "timetable")
    )
    return write_tables(folder, timetable=rows)


def candidates_by_department(courses):
    candidates = defaultdict(set)
    for row in courses:
        candidates[row["katedra"]].update(
            *(reference_id_set(row[column]) for column in STAFF_LISTS.values())
        )
    return candidates


def test_event_type_error_is_at_most_half_of_majority_baseline(spark, medium_dir):
    events = read_table_rows(medium_dir, "timetable")
    training_labels = (row["typ_akce_zkr"] for row in events if row["rok"] != "2024")
    [(majority_class, _)] = Counter(
        label for label in training_labels if label in EVENT_TYPES
    ).most_common(1)
    predictions = (
        predict_event_type(spark, medium_dir).filter("typ_akce_zkr <> ''").collect()
    )
    error_count = sum(row.predicted != row.typ_akce_zkr for row in predictions)
    assert len(predictions) >= 100
    assert (
        error_count
        <= sum(majority_class != row.typ_akce_zkr for row in predictions) / 2
    )


def test_mislabelled_and_unlabelled_events_are_classified_by_room_capacity(
    spark, tmp_path
):
    capacity_by_type = {"Př": "200", "Cv": "30", "Se": "12"}
    training_events = [
        event(
            "KA",
            "old",
            event_type,
            rok=year,
            kapacita_mistnosti=capacity_by_type[event_type],
            obsazeni=invalid_enrolment,
        )
        for event_type in EVENT_TYPES * 20
        for year, invalid_enrolment in [("2023", "7+"), (None, None)]
    ]
    test_events = [
        event("KA", "mistyped", "Se", kapacita_mistnosti=" 180 "),
        event("KA", "untyped", "", rok=None, kapacita_mistnosti="32"),
        event("KA", "exam", "Zk", kapacita_mistnosti="200"),
    ]
    predictions_df = predict_event_type(
        spark, write_tables(tmp_path, timetable=training_events + test_events)
    )
    expected = [("mistyped", "Př"), ("untyped", "Cv")]
    assert to_multiset(predictions_df.select("predmet", "predicted")) == to_multiset(
        expected
    )


def test_held_out_event_types_do_not_leak_into_training(spark, small_dir, tmp_path):
    def relabel(row):
        return (
            {"typ_akce_zkr": "Se", "typ_akce": "x"}
            if row["typ_akce_zkr"] in EVENT_TYPES
            else {}
        )

    modified_dir = write_modified_2024_timetable(small_dir, tmp_path, relabel)
    predictions = [
        to_multiset(predict_event_type(spark, d).drop("typ_akce_zkr"))
        for d in (small_dir, modified_dir)
    ]
    assert predictions[0] == predictions[1]


def test_every_eligible_messy_event_gets_a_predicted_type(spark, messy, messy_dir):
    eligible_events = [
        row
        for row in messy["timetable"]
        if not row["typ_akce_zkr"]
        or (row["rok"] == "2024" and row["typ_akce_zkr"] in EVENT_TYPES)
    ]
    predictions = predict_event_type(spark, messy_dir).collect()
    assert Counter(row.roak_idno for row in predictions) == Counter(
        row["roak_idno"] for row in eligible_events
    )
    assert all(
        row.predicted in EVENT_TYPES and 0 <= row.confidence <= 1 for row in predictions
    )


def test_forecast_mae_is_well_below_planned_enrolment_mae(spark, medium_dir):
    labelled_df = forecast_enrolment(spark, medium_dir).dropna(
        subset=["planned", "enrolled"]
    )
    mae_df = labelled_df.selectExpr(
        "avg(abs(forecast - enrolled))", "avg(abs(planned - enrolled))"
    )
    forecast_mae, planned_mae = mae_df.first()
    assert forecast_mae <= 0.45 * planned_mae


def test_forecast_uses_per_course_enrolment_ratio(spark, tmp_path):
    training_events = [
        event("KA", code, rok="2023", plan_obsazeni="100", obsazeni=enrolled)
        for code, enrolled in [
            ("liked", "90"),
            ("dull", "30"),
            ("dull", "-1"),
            ("dull", "x"),
        ]
        * 20
    ]
    planned_by_course = {"liked": "200", "dull": "200", "new": "200", None: "?"}
    test_events = [
        event("KA", code, plan_obsazeni=planned)
        for code, planned in planned_by_course.items()
    ]
    forecasts_df = forecast_enrolment(
        spark, write_tables(tmp_path, timetable=training_events + test_events)
    )
    expected = {"liked": 180, "dull": 60, "new": 120, None: 60}
    assert {r.predmet: r.forecast for r in forecasts_df.collect()} == pytest.approx(
        expected, rel=0.02
    )


def test_forecast_year_enrolment_does_not_leak_into_training(
    spark, small_dir, tmp_path
):
    modified_dir = write_modified_2024_timetable(
        small_dir, tmp_path, lambda row: {"obsazeni": "999"}
    )
    forecasts = [
        to_multiset(
            forecast_enrolment(spark, data_dir).selectExpr(
                "roak_idno", "round(forecast, 6)"
            )
        )
        for data_dir in (small_dir, modified_dir)
    ]
    assert forecasts[0] == forecasts[1]


def test_every_messy_event_gets_a_finite_forecast(spark, messy, messy_dir):
    forecasts = [row.forecast for row in forecast_enrolment(spark, messy_dir).collect()]
    assert len(forecasts) == sum(row["rok"] == "2024" for row in messy["timetable"])
    assert all(math.isfinite(forecast) and forecast >= 0 for forecast in forecasts)


def test_most_staffing_gaps_get_a_confirmed_suggestion(spark, medium_dir):
    candidates = candidates_by_department(read_table_rows(medium_dir, "courses"))
    role_by_event_type = {role.event_type: role.name for role in ROLES}
    solvable_keys = {
        (
            row["rok"],
            row["katedra"],
            row["predmet"],
            role_by_event_type.get(row["typ_akce_zkr"]),
        )
        for row in read_table_rows(medium_dir, "timetable")
        if reference_id_set(row[EVENT_TEACHERS]) & candidates[row["katedra"]]
    }
    suggestions = suggest_teachers(spark, medium_dir).collect()
    solvable_gaps = solvable_keys & {row[:4] for row in suggestions}
    assert len(solvable_gaps) >= 100
    assert len({row[:4] for row in suggestions if row.confirmed}) >= 0.7 * len(
        solvable_gaps
    )


def test_previous_year_tutor_ranks_above_busiest_teacher(spark, tmp_path):
    staffed_courses = [
        course("KA", f"c{number}", "1", f"/{10 + number}/", "0/2/0", rok=year)
        for number in range(10)
        for year in ("2023", "2024")
    ]
    gap_courses = [
        course("KA", "gap", "1", "/7, x/", "0/2/0", rok="2023"),
        course("KA", "gap", "1", "/?/", "0/0,5/"),
    ]
    events = [event("KA", "gap", "Cv", "7")]
    data_dir = write_tables(
        tmp_path, courses=staffed_courses + gap_courses, timetable=events
    )
    suggestions_df = suggest_teachers(spark, data_dir).select(
        "suggestion_no", "idno", "confirmed"
    )
    assert to_multiset(suggestions_df) == to_multiset(
        [(1, 7, True), (2, 1, False), (3, 10, False)]
    )


def test_every_messy_staffing_gap_gets_up_to_three_department_teachers(
    spark, messy, messy_dir
):
    def nulls_first_sort_key(row):
        return [(row.get(name) is not None, row.get(name)) for name in COURSE_COLUMNS]

    records = sorted(messy["courses"], key=nulls_first_sort_key, reverse=True)
    min_record_by_key = {tuple(map(row.get, COURSE_KEY)): row for row in records}
    candidates = candidates_by_department(records)
    expected = [
        (*key, role.name, index + 1)
        for key, row in min_record_by_key.items()
        for role in ROLES
        if None not in key and any(reference_id_set(row[role.quantity]))
        if not reference_id_set(row[role.ids])
        for index in range(min(3, len(candidates[row["katedra"]])))
    ]
    suggestions = suggest_teachers(spark, messy_dir).collect()
    assert to_multiset(row[:5] for row in suggestions) == to_multiset(expected)
    assert len({(row[:4], row.idno) for row in suggestions}) == len(suggestions)
    assert all(row.idno in candidates[row.katedra] for row in suggestions)


@pytest.mark.parametrize(
    "job", [predict_event_type, forecast_enrolment, suggest_teachers]
)
def test_empty_input_returns_no_predictions(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
