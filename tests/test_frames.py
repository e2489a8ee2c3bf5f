"""Tests for schema-agnostic DataFrame conversions and deduplication."""

from rosterlens.operators import frames
from rosterlens.operators.normalize import normalize_courses, normalize_timetable
from rosterlens.operators.pick_lists import filter_programmes
from rosterlens.operators.workplaces import list_workplaces
from tests.support import to_multiset, course, event, make_df


def test_union_batches_casts_to_target_types_and_rejects_invalid_rows(spark):
    first_df = spark.createDataFrame(
        [(1, 0.5, "007")], "seats bigint, share double, code string"
    )
    rows = [("", " 12 ", ""), ("08", "", "1.5"), ("x", "12+", "?"), ("y", " ", None)]
    second_df = spark.createDataFrame(rows, "code string, seats string, share string")
    valid_df, rejected_df = frames.union_batches(
        [first_df, second_df, second_df.limit(0)], dict(first_df.dtypes)
    )
    assert valid_df.dtypes == first_df.dtypes
    assert to_multiset(valid_df) == to_multiset(
        [(1, 0.5, "007"), (12, None, ""), (None, 1.5, "08")]
    )
    expected_rejected = [
        ("12+", "?", "x", ["seats", "share"]),
        (" ", None, "y", ["seats"]),
    ]
    assert to_multiset(rejected_df) == to_multiset(expected_rejected)


def test_only_empty_strings_become_null(spark):
    df = spark.createDataFrame(
        [("", " ", 0, "")], "`a.b` string, c string, d bigint, e string"
    )
    assert to_multiset(frames.empty_to_null(df, ["a.b", "c", "d"])) == to_multiset(
        [(None, " ", 0, "")]
    )


def test_wraps_numbers_as_arrays_and_flattens_arrays_to_strings(spark):
    schema = "idno bigint, ids array<bigint>, identifier string"
    wrapped_df = frames.wrap_as_arrays(
        spark.createDataFrame([(1, [2, None, 3], "K/1"), (None, None, None)], schema)
    )
    assert to_multiset(wrapped_df) == to_multiset(
        [([1], [2, None, 3], "K/1"), (None, None, None)]
    )
    assert to_multiset(frames.flatten_arrays(wrapped_df)) == to_multiset(
        [("1", "2,3"), (None, None)]
    )


def test_deduplication_excludes_ignored_columns(spark):
    term_records = [course("KA", "1", semestr=term) for term in ("ZS", "LS", None)]
    courses_df = make_df(spark, "courses", [*term_records, course("KA", "1", nazev="")])
    deduplicated_df = frames.deduplicate_with_counts(courses_df, ignore=["semestr"])
    assert set(deduplicated_df.columns) == {*courses_df.columns, "copies"} - {"semestr"}
    assert to_multiset(deduplicated_df.select("nazev", "copies")) == to_multiset(
        [(None, 3), ("", 1)]
    )


def test_normalize_courses_explodes_quantity_combinations(spark):
    raw_df = make_df(spark, "courses", [course("KA", "1", "7, x", hours="1,5/2,2/")])
    courses_df = normalize_courses(raw_df.selectExpr("*", "'kept' AS extra"))
    result_df = courses_df.select(
        "jednotek_prednasek", "jednotek_seminare", "garanti_ucit_idno", "extra"
    )
    assert to_multiset(result_df) == {
        (1, None, (7, None), "kept"): 2,
        (5, None, (7, None), "kept"): 2,
    }


def test_normalize_timetable_accepts_numeric_teacher_ids(spark):
    raw_df = make_df(
        spark, "timetable", [event("KA", "1", "Př", "7"), event(None, "1", "Př", None)]
    )
    ids_column = "vsichni_ucitele_ucit_idno"
    events_df = normalize_timetable(
        raw_df.withColumn(ids_column, raw_df[ids_column].cast("int"))
    )
    assert "semestr" not in events_df.columns
    assert to_multiset(events_df.select("identifier", ids_column)) == to_multiset(
        [("KA/1", [7]), (None, None)]
    )


def test_filter_programmes_combines_filters(spark):
    faculty_levels = [("F1", "Bc"), ("F2", "Bc"), ("F1", "PhD"), (None, "Bc")]
    rows = (
        {"stpr_idno": n, "fakulta": f, "typ": t}
        for n, (f, t) in enumerate(faculty_levels)
    )
    programmes_df = make_df(spark, "programmes", rows)
    assert filter_programmes(programmes_df, levels=["Bc"]).count() == 3
    assert filter_programmes(programmes_df, ["F1", "F3"], ["Bc"]).first().stpr_idno == 0


def test_list_workplaces_returns_direct_children(spark, messy):
    departments_df = list_workplaces(
        make_df(spark, "workplaces", messy["workplaces"]), "K", ["F2"]
    )
    assert to_multiset(departments_df) == to_multiset([("KA", "F2"), ("KB", "F2")])


def test_deduplication_compares_all_columns_but_shuffles_only_selected(spark, capsys):
    note_pairs = [
        ("a", "b"),
        ("ab", ""),
        ("ab", None),
        (None, "ab"),
        ("a:1:b", None),
        ("-1", None),
    ]
    note_pairs += [(None, "-1"), (None, None), ("", ""), ("A", "b"), ("a ", "b")]
    rows = [("x", *pair, 1) for pair in note_pairs] * 2 + [("x", "a", "b", 2)]
    df = spark.createDataFrame(
        rows, "shown string, note string, `note.2` string, seats int"
    )
    deduplicated_df = frames.deduplicate_with_counts(df).select("shown", "copies")
    deduplicated_df.explain()
    plan_lines = capsys.readouterr().out.splitlines()
    agg_exchange_lines = [
        line for line in plan_lines if "Aggregate" in line or "Exchange" in line
    ]
    assert agg_exchange_lines and not any("note" in line for line in agg_exchange_lines)
    assert to_multiset(deduplicated_df) == {("x", 2): len(note_pairs), ("x", 1): 1}
