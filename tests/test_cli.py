"""CLI tests, run in-process with the shared test Spark session."""

import pytest

from rosterlens.cli import main
from rosterlens.plans.registry import JOBS
from rosterlens.schema import COURSE_HEADERS, TIMETABLE_HEADERS
from tests.support import course, make_csv_body, event, local, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_lists_registered_jobs(capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


@pytest.mark.parametrize("rules", ['["no_guarantor"]', "no_guarantor"])
def test_run_accepts_parameters_and_saves_result(spark, small_dir, tmp_path, rules):
    options = ["--set", f"rules={rules}", "--save", f"{tmp_path}/result"]
    main(
        [
            "run",
            "all_findings",
            "--data-dir",
            small_dir,
            "--output-dir",
            str(tmp_path),
            *options,
        ]
    )
    saved_df = spark.read.parquet(f"{tmp_path}/result")
    assert {row.rule for row in saved_df.collect()} == {"no_guarantor"}
    assert len(list(tmp_path.glob("findings/*/_year=202?"))) > 1


def test_run_rejects_unknown_parameter(small_dir):
    with pytest.raises(SystemExit, match="does not take"):
        main(["run", "event_types", "--data-dir", small_dir, "--set", "year=2024"])


def test_audit_writes_reports_for_scope(tmp_path, capsys):
    tables = {"courses": [course("KA", "1")], "timetable": [event("KA", "1")]}
    dir_args = [
        "--data-dir",
        write_tables(tmp_path, **tables),
        "--output-dir",
        f"{tmp_path}/out",
    ]
    main(["audit", "department", "KA", "--user", "ann", "--year", "2024", *dir_args])
    assert "bez_garanta_ann.csv" in capsys.readouterr().out
    assert len(list(tmp_path.glob("out/user_reports/*/*/*.csv"))) == 13


def test_run_prints_output_dir_when_not_specified(small_dir, capsys):
    main(["run", "teacher_directory_refresh", "--data-dir", small_dir])
    output_dir = (
        capsys.readouterr().out.splitlines()[0].removeprefix("Published under ")
    )
    assert list(local(output_dir).glob("directory/*/teachers/*.csv"))


def test_audits_saved_responses_and_shows_report(tmp_path, capsys):
    (tmp_path / "c.csv").write_text(
        make_csv_body(COURSE_HEADERS, [course("KA", "01", nazev="Účty")])
    )
    (tmp_path / "t.csv").write_text(
        make_csv_body(TIMETABLE_HEADERS, [event("KA", "01")])
    )
    output_args = ["--output-dir", f"{tmp_path}/out"]
    main(["audit-files", f"{tmp_path}/c.csv", f"{tmp_path}/t.csv", *output_args])
    main(["show", "no_guarantor", *output_args])
    assert "Účty" in capsys.readouterr().out
