"""Extract cell text from a single XLSX file. Runs on the executors."""

import io
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.parsers import expat

# Exceptions that reading a corrupt or invalid workbook can raise.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    struct.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_ROW_TAG = "http://schemas.openxmlformats.org/spreadsheetml/2006/main row"
_ESCAPED_CHARACTER = re.compile(r"_x((?![dD][89a-fA-F])[0-9a-fA-F]{4})_")


def read_first_sheet(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield ``(row number, {column number: text})`` for each row of the first sheet in tab order.

    Numeric values are returned as their stored text. Empty cells are omitted.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        sheet_path, strings_path = _find_first_sheet_parts(package)
        shared_strings = (
            [_text(item) for item in _iter_elements(package, strings_path, "si")]
            if strings_path
            else []
        )

        row_no, column_numbers = 0, {}
        for row in _iter_elements(package, sheet_path, "row"):
            row_no, column, cells = int(row.get("r", row_no + 1)), 0, {}
            for cell in row:
                letters = cell.get("r", "").rstrip("0123456789")
                if letters not in column_numbers:
                    column_numbers[letters] = _column_number(letters)
                column = column_numbers[letters] or column + 1
                if value := _read_cell_value(cell, shared_strings):
                    cells[column] = value
            yield row_no, cells


def count_rows(content: bytes) -> int:
    """Count the first sheet's rows, header included. Parses all its XML without building cells."""
    parser = expat.ParserCreate(namespace_separator=" ")
    end_tags = []
    row_count = 0
    parser.EndElementHandler = end_tags.append
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        sheet_path, _ = _find_first_sheet_parts(package)
        with package.open(sheet_path) as stream:
            while True:
                chunk = stream.read(1 << 20)
                parser.Parse(chunk, not chunk)
                row_count += end_tags.count(_ROW_TAG)
                end_tags.clear()
                if not chunk:
                    return row_count


def _find_first_sheet_parts(package: zipfile.ZipFile) -> tuple[str, str | None]:
    """Return the paths of the first sheet in tab order and the shared strings table, if present."""
    workbook_path = _read_relationships(package, "")["officeDocument"]
    part_paths = _read_relationships(package, workbook_path)
    first_sheet = ElementTree.fromstring(package.read(workbook_path)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    rel_id = {name.rpartition("}")[2]: value for name, value in first_sheet.items()}[
        "id"
    ]
    return part_paths[rel_id], part_paths.get("sharedStrings")


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both ID and type."""
    folder, name = posixpath.split(part)
    paths = {}
    for rel in ElementTree.fromstring(
        package.read(posixpath.join(folder, f"_rels/{name}.rels"))
    ):
        path = posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
            "/"
        )
        paths[rel.attrib["Id"]] = paths[posixpath.basename(rel.attrib["Type"])] = path
    return paths


def _iter_elements(
    package: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements with the given tag, clearing each after use to limit memory usage."""
    tag_suffix = "}" + tag
    with package.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(tag_suffix):
                yield element
                element.clear()


def _column_number(letters: str) -> int:
    return sum(
        (ord(letter) - 64) * 26**power for power, letter in enumerate(reversed(letters))
    )


def _read_cell_value(
    cell: ElementTree.Element, shared_strings: list[str]
) -> str | None:
    for child in cell:
        if child.tag.endswith("}v") and child.text:
            return (
                shared_strings[int(child.text)] if cell.get("t") == "s" else child.text
            )
        if child.tag.endswith("}is"):
            return _text(child)
    return None


def _text(element: ElementTree.Element) -> str:
    """Extract the text of a plain or rich text string, excluding phonetic hints."""
    text = ""
    for child in element:
        if child.tag.endswith("}t"):
            text += child.text or ""
        elif child.tag.endswith("}r"):
            text += child.findtext("{*}t", "")
    return (
        _ESCAPED_CHARACTER.sub(lambda m: chr(int(m[1], 16)), text)
        if "_x" in text
        else text
    )
