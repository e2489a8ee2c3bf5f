"""Test helpers for building small raw tables and comparing results."""

import base64
import io
import json
import re
import zipfile
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from rosterlens.schema import (
    COURSE_COLUMNS,
    SERVICE_HEADERS,
    TIMETABLE_COLUMNS,
    column_name,
)

_TYPES = {
    "fetched_at": pa.timestamp("us"),
    "requested_at": pa.timestamp("us"),
    "exported_at": pa.timestamp("us"),
    "search_target": pa.list_(pa.string()),
    "wishes": pa.list_(pa.string()),
    "http_status": pa.int32(),
    "file_bytes": pa.binary(),
    **dict.fromkeys(
        "stpr_idno obor_idno request_id response_id workbook_id".split(), pa.int64()
    ),
    "answer_id": pa.int64(),
}


def _make_schema(columns, **type_overrides):
    columns = columns.split() if isinstance(columns, str) else columns
    return pa.schema(
        {name: (_TYPES | type_overrides).get(name, pa.string()) for name in columns}
    )


SCHEMAS = {
    "timetable": _make_schema([*TIMETABLE_COLUMNS, "fetched_at"]),
    "courses": _make_schema(COURSE_COLUMNS),
    "teachers": _make_schema("ucit_idno nazev", ucit_idno=pa.int64()),
    "workplaces": _make_schema("zkratka typ_pracoviste nadrazene_pracoviste"),
    "programmes": _make_schema("stpr_idno nazev nazev_an typ forma fakulta kod"),
    "branches": _make_schema("obor_idno stpr_idno"),
    "branch_courses": _make_schema(["obor_idno", "vyznam_predmetu", *COURSE_COLUMNS]),
    "teacher_courses": _make_schema(
        "ucit_idno zkratka nazev katedra rok garant prednasejici cvicici seminarici",
        ucit_idno=pa.int64(),
    ),
    "audit_requests": _make_schema(
        "request_id requested_at search_type search_target rok lang file_format wishes user_info",
        rok=pa.int32(),
    ),
    "responses": _make_schema(
        "response_id fetched_at service katedra rok http_status body"
    ),
    "workbooks": _make_schema("workbook_id exported_at service katedra file_bytes"),
    "service_answers": _make_schema(
        "answer_id fetched_at endpoint subject rok lang http_status body"
    ),
}


def at(hours):
    return datetime(2024, 9, 1) + timedelta(hours=hours)


def course(
    katedra,
    zkratka,
    guarantors="",
    staff="//",
    hours="0/0/0",
    unit="HOD/TYD",
    **overrides,
):
    """Build a course record. ``staff`` and ``hours`` use the format lectures/tutorials/seminars."""
    staff_columns = (
        "prednasejici_ucit_idno",
        "cvicici_ucit_idno",
        "seminarici_ucit_idno",
    )
    hours_columns = ("jednotek_prednasek", "jednotek_cviceni", "jednotek_seminare")
    return {
        "rok": "2024",
        "katedra": katedra,
        "zkratka": zkratka,
        "garanti_ucit_idno": guarantors,
        **dict(zip(staff_columns, staff.split("/"))),
        **dict(zip(hours_columns, hours.split("/"))),
        **dict.fromkeys(
            ("jednotka_prednasky", "jednotka_cviceni", "jednotka_seminare"), unit
        ),
        **overrides,
    }


def event(katedra, predmet, kind="Př", teachers="", **overrides):
    """Build a timetable row, scheduled by default on Monday mornings of the winter term."""
    return {
        "rok": "2024",
        "katedra": katedra,
        "predmet": predmet,
        "typ_akce_zkr": kind,
        "vsichni_ucitele_ucit_idno": teachers,
        "datum_od": "23.9.2024",
        "datum_do": "16.12.2024",
        "hodina_skut_od": "09:00",
        "hodina_skut_do": "10:50",
        "fetched_at": at(0),
        **overrides,
    }


def make_csv_body(headers, records, line_end="\n"):
    """Serialize records, keyed by table column name, in the service's CSV format."""

    def format_row(values):
        return ";".join(
            "" if v is None else '"' + v.replace('"', '""') + '"' for v in values
        )

    rows = [
        headers,
        *([record.get(column_name(h)) for h in headers] for record in records),
    ]
    return "".join(format_row(row) + line_end for row in rows)


def response(response_id, service, katedra, records, hour=0, **overrides):
    return {
        "response_id": response_id,
        "fetched_at": at(hour),
        "service": service,
        "katedra": katedra,
        "rok": "2024",
        "http_status": 200,
        "body": make_csv_body(SERVICE_HEADERS[service], records),
        **overrides,
    }


def encode_sign_in(user_name):
    # Synthetic sign-in payload for tests.
    document = json.dumps({"userInfo": [{"userName": user_name}]}, ensure_ascii=False)
    return base64.b64encode(document.encode()).decode()


def make_workbook(rows, shared=False):
    """Build XLSX bytes with the first tab stored as the second sheet, unlike the library's output.

    ``rows`` maps row numbers to lists of strings, integers and None.
    """
    shared_strings = []

    def render_cell(row_no, column, value):
        address = f"{chr(64 + column // 26) if column > 25 else ''}{chr(65 + column % 26)}{row_no}"
        if isinstance(value, int):
            return f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t>'
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_no, values):
        cells = (
            render_cell(row_no, *cell)
            for cell in enumerate(values)
            if cell[1] is not None
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    sheet_data = "".join(render_row(*numbered_row) for numbered_row in rows.items())
    return make_raw_workbook(sheet_data, "".join(shared_strings))


def make_raw_workbook(sheet_data, shared_strings=""):
    base_uri = "http://schemas.openxmlformats.org"
    main_ns = f"{base_uri}/spreadsheetml/2006/main"
    document_rels_ns = f"{base_uri}/officeDocument/2006/relationships"
    package_rels_ns = f"{base_uri}/package/2006/relationships"

    def render_relationships(**targets):
        elements = "".join(
            f'<Relationship Id="{rel_id}" Type="{document_rels_ns}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in targets.items()
        )
        return f'<Relationships xmlns="{package_rels_ns}">{elements}</Relationships>'

    def render_sheet(rows_xml):
        return f'<worksheet xmlns="{main_ns}"><sheetData>{rows_xml}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": render_relationships(book=("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f"""<workbook xmlns="{main_ns}" xmlns:r="{document_rels_ns}"><sheets>
            <sheet name="Data" sheetId="2" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/>
            </sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": render_relationships(
            b=("worksheet", "/xl/worksheets/sheet2.xml"),
            a=("worksheet", "worksheets/sheet1.xml"),
            s=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": render_sheet(
            '<row r="2"><c r="A2"><v>1</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": render_sheet(sheet_data),
        "xl/sharedStrings.xml": f'<sst xmlns="{main_ns}">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, text in parts.items():
            package.writestr(name, text)
    return buffer.getvalue()


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), SCHEMAS[table_name])


def make_df(spark, table_name, rows):
    """Create a DataFrame from dicts using the raw table's schema. Omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder, **tables):
    """Write all raw tables to ``folder`` as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def reference_integer(text):
    """Pure Python reference implementation of ``parse_integer``."""
    match = re.fullmatch(r"[^\S\x1c-\x1f]*([+-]?[0-9]+)[^\S\x1c-\x1f]*", text or "")
    return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None


def reference_id_list(text):
    """Pure Python reference implementation of ``parse_id_list``."""
    ids = [reference_integer(token) for token in (text or "").split(",")]
    return ids if any(idno is not None for idno in ids) else None


def reference_id_set(text):
    return set(reference_id_list(text) or []) - {None}


def local(path):
    """Convert a path returned by the library to a local ``Path``, stripping any ``file:`` scheme."""
    return Path(path.removeprefix("file:"))


@contextmanager
def override_spark_conf(spark, values):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(sql, data_dir):
    """Run a DuckDB query on the raw tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(result_df, sql, data_dir):
    columns, rows = run_sql(sql, data_dir)
    assert result_df.columns == columns
    actual = to_multiset(result_df)
    expected = to_multiset(rows)
    assert (
        actual == expected
    ), f"missing: {expected - actual}; unexpected: {actual - expected}"
