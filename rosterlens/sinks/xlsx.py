"""Streams rows into one XLSX file with a single, unformatted sheet. Runs on executors."""

import zipfile
from collections.abc import Iterable
from typing import BinaryIO

# A sheet has 2^20 rows, and the header takes one.
MAX_SHEET_ROWS = 1_048_575

# A non-ZIP64 entry is limited to 2 GiB. Leave headroom for compression overhead.
MAX_PLAIN_ZIP_BYTES = 2_000_000_000

# The static parts of an Office Open XML workbook.
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_SPREADSHEET_NS = f"{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats"
_RELATIONSHIP_TEMPLATE = (
    f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">'
    f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/{{kind}}" Target="{{target}}"/></Relationships>'
)
_PACKAGE_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">'
        f'<Default Extension="rels" ContentType="{_MEDIA_TYPE_PREFIX}-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        '<Override PartName="/xl/workbook.xml"'
        f' ContentType="{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.sheet.main+xml"/>'
        '<Override PartName="/xl/worksheets/sheet1.xml"'
        f' ContentType="{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": _RELATIONSHIP_TEMPLATE.format(
        kind="officeDocument", target="xl/workbook.xml"
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        '<sheets><sheet name="Report" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": _RELATIONSHIP_TEMPLATE.format(
        kind="worksheet", target="worksheets/sheet1.xml"
    ),
}


def write_sheet(stream: BinaryIO, rows_xml: Iterable[bytes], size: int) -> None:
    """Write a single-sheet workbook from ``rows_xml``, which totals ``size`` bytes.

    ZIP64 is used only if the sheet exceeds the standard zip limit, as older programs cannot open it.
    """
    use_zip64 = size > MAX_PLAIN_ZIP_BYTES
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=3) as package:
        for name, content in _PACKAGE_PARTS.items():
            package.writestr(name, _XML_DECLARATION + content)
        with package.open(
            "xl/worksheets/sheet1.xml", "w", force_zip64=use_zip64
        ) as sheet:
            sheet.write(
                f'{_XML_DECLARATION}<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>'.encode()
            )
            for chunk in rows_xml:
                sheet.write(chunk)
            sheet.write(b"</sheetData></worksheet>")
