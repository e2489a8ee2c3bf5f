"""The ``rosterlens`` command: list jobs, run a job, or audit a scope or saved files on demand."""

import argparse
import inspect
import json
from collections.abc import Sequence
from pathlib import Path
from typing import Any

from rosterlens.operators.frames import MissingColumnsError
from rosterlens.plans.exports import CSV_REPORTS
from rosterlens.plans.registry import JOBS
from rosterlens.plans.requests import audit
from rosterlens.rules.audit import RULES, run_audit
from rosterlens.schema import DEPARTMENT, FACULTY, PROGRAMME, REPORT_FORMATS, TEACHER
from rosterlens.session import build_session
from rosterlens.sinks.reports import write_csv_reports, write_report
from rosterlens.sources.csv_files import read_service_csv, read_windows_csv
from rosterlens.sources.service import HttpTransport, PullFailedError
from rosterlens.sources.tables import Tables
from rosterlens.storage.scratch import new_scratch_path
from rosterlens.storage.versions import VersionedFolder

_AUDIT_SCOPES = {
    "department": DEPARTMENT,
    "faculty": FACULTY,
    "teacher": TEACHER,
    "programme": PROGRAMME,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to the command-line arguments."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except (MissingColumnsError, PullFailedError) as error:
        raise SystemExit(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rosterlens", description=__doc__.replace("``", "")
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser("run", help="run a job over stored tables")
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--data-dir", required=True, help="folder of the raw tables"
    )
    run_parser.add_argument(
        "--output-dir", help="folder for the tables and files that the job writes"
    )
    run_parser.add_argument(
        "--service-url", help="base address of the web service, for jobs that call it"
    )
    run_parser.add_argument(
        "--save", metavar="PATH", help="write the result instead of showing its start"
    )
    run_parser.add_argument(
        "--format", choices=("parquet", *REPORT_FORMATS), default="parquet"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_job_parameter,
        metavar="NAME=JSON",
        help="a parameter of the job, such as year=2024; a list of one may be given bare",
    )

    audit_parser = subparsers.add_parser(
        "audit", help="write one user's thirteen reports for a scope"
    )
    audit_parser.set_defaults(command=_audit_scope)
    audit_parser.add_argument("scope", choices=_AUDIT_SCOPES)
    audit_parser.add_argument("targets", nargs="+", help="codes or IDs")
    audit_parser.add_argument(
        "--user", required=True, help="name that the report files carry"
    )
    audit_parser.add_argument("--output-dir", required=True)
    audit_parser.add_argument(
        "--year", type=int, help="academic year; by default the current one"
    )
    audit_parser.add_argument("--format", choices=REPORT_FORMATS, default="csv")
    source_group = audit_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data-dir", help="folder of the raw tables")
    source_group.add_argument(
        "--service-url", help="base address of the web service to pull from"
    )
    audit_parser.add_argument(
        "--lang", default="cs", help="language to ask the service for"
    )
    for subparser in (run_parser, audit_parser):
        subparser.add_argument(
            "--credentials",
            type=Path,
            help="JSON file with cookies, basic_auth, parameters or user_parameter",
        )

    audit_files_parser = subparsers.add_parser(
        "audit-files", help="audit CSV answers saved from the service"
    )
    audit_files_parser.set_defaults(command=_audit_files)
    audit_files_parser.add_argument(
        "courses", help="file or folder of catalogue answers"
    )
    audit_files_parser.add_argument(
        "timetable", help="file or folder of timetable answers"
    )
    audit_files_parser.add_argument("--output-dir", required=True)

    show_parser = subparsers.add_parser(
        "show", help="show the start of a published CSV report"
    )
    show_parser.set_defaults(command=_show_report)
    show_parser.add_argument("rule", choices=RULES, metavar="RULE")
    show_parser.add_argument("--output-dir", required=True)
    return parser


def _parse_job_parameter(text: str) -> tuple[str, Any]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to the raw string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0].replace('``', '')}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    job_kwargs = dict(arguments.set)
    if arguments.output_dir:
        job_kwargs["output_dir"] = arguments.output_dir
    if arguments.service_url:
        job_kwargs["transport"] = _transport(arguments)
    signature_params = inspect.signature(job).parameters
    accepted_names = list(signature_params)[2:]
    if unknown_names := [name for name in job_kwargs if name not in accepted_names]:
        raise SystemExit(
            f"{arguments.job} does not take {unknown_names}; it takes {accepted_names}"
        )
    for name, value in job_kwargs.items():
        if "Sequence" in str(signature_params[name].annotation) and isinstance(
            value, str | int
        ):
            job_kwargs[name] = [str(value)]

    spark = build_session(arguments.master)
    if "output_dir" in accepted_names and "output_dir" not in job_kwargs:
        job_kwargs["output_dir"] = new_scratch_path(spark, arguments.job)
    result_df = job(spark, arguments.data_dir, **job_kwargs)
    if "output_dir" in job_kwargs:
        print(f"Published under {job_kwargs['output_dir']}")
    if not arguments.save:
        result_df.show(truncate=40)
    elif arguments.format == "parquet":
        result_df.write.parquet(arguments.save)
    else:
        print(write_report(result_df, arguments.save, arguments.format))


def _transport(arguments: argparse.Namespace) -> HttpTransport:
    credentials = (
        json.loads(arguments.credentials.read_text()) if arguments.credentials else {}
    )
    return HttpTransport(arguments.service_url, **credentials)


def _audit_scope(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    source = (
        Tables.stored(spark, arguments.data_dir)
        if arguments.data_dir
        else _transport(arguments)
    )
    manifest_df = audit(
        spark,
        source,
        arguments.output_dir,
        _AUDIT_SCOPES[arguments.scope],
        arguments.targets,
        arguments.user,
        arguments.year,
        arguments.format,
        lang=arguments.lang,
    )
    manifest_df.select("rule", "report_rows", "paths").orderBy("rule").show(
        truncate=False
    )


def _audit_files(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    tables = (
        read_service_csv(spark, path)
        for path in (arguments.courses, arguments.timetable)
    )
    reports_folder = VersionedFolder(spark, f"{arguments.output_dir}/{CSV_REPORTS}")
    with reports_folder.publish() as version_dir:
        write_csv_reports(run_audit(*tables), version_dir).orderBy("rule").show(
            truncate=False
        )
    print(f"Published under {reports_folder.current()}")


def _show_report(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    rule = RULES[arguments.rule]
    version_dir = VersionedFolder(
        spark, f"{arguments.output_dir}/{CSV_REPORTS}"
    ).current()
    read_windows_csv(spark, f"{version_dir}/{rule.stem}", rule.columns).show(
        truncate=40
    )
