"""Parse the first sheet of an XLSX workbook into rows of strings. Runs on the executors."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Collection, Iterator
from itertools import batched
from xml.etree import ElementTree

import pyarrow as pa

from basketworks.sources.folders import SharedFolder
from basketworks.tasks import Batches, Columns, iter_rows

# Errors that a truncated, encrypted or non-XLSX file can raise at any stage of parsing.
_WORKBOOK_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    RuntimeError,
    ValueError,
)
_BATCH_ROWS = 4096
_ESCAPED_CHARACTER = re.compile(r"_x((?![dD][89a-fA-F])[0-9a-fA-F]{4})_")


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements with the given tag from an XML part, clearing each after use to free memory."""
    with archive.open(part_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _children(element: ElementTree.Element, tag: str) -> list[ElementTree.Element]:
    """Find children by tag in the element's own namespace, which is much faster than a namespace wildcard."""
    return element.findall(element.tag[: element.tag.find("}") + 1] + tag)


def _extract_text(element: ElementTree.Element) -> str:
    runs = _children(element, "t") or element.findall("{*}r/{*}t")
    text = "".join(run.text or "" for run in runs)
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _read_sheet_path_and_shared_strings(
    archive: zipfile.ZipFile,
) -> tuple[str, list[str]]:
    relationships = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    part_paths = {
        rel.attrib["Id"]: posixpath.normpath(
            posixpath.join("/xl", rel.attrib["Target"])
        ).lstrip("/")
        for rel in relationships
    }
    sheet = ElementTree.fromstring(archive.read("xl/workbook.xml")).findall(
        "{*}sheets/{*}sheet"
    )[0]
    sheet_rel_id = [
        value for key, value in sheet.attrib.items() if key.endswith("}id")
    ][0]
    shared_strings = [
        _extract_text(element)
        for rel in relationships
        if rel.attrib["Type"].endswith("/sharedStrings")
        for element in _iter_elements(archive, part_paths[rel.attrib["Id"]], "si")
    ]
    return part_paths[sheet_rel_id], shared_strings


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_cells(row: ElementTree.Element, shared_strings: list[str]) -> dict[int, str]:
    """Return a row's non-empty cell values keyed by column number. Error cells are treated as empty."""
    cells, column = {}, 0
    for cell in row:
        column = _column_number(cell.get("r", "")) or column + 1
        cell_type = cell.get("t")
        if cell_type == "inlineStr":
            value = "".join(_extract_text(element) for element in _children(cell, "is"))
        else:
            value = "".join(element.text or "" for element in _children(cell, "v"))
            if value and cell_type == "s":
                value = shared_strings[int(value)]
        if value and cell_type != "e":
            cells[column] = value
    return cells


def read_sheet_columns(
    content: bytes, headers: Collection[str]
) -> Iterator[list[pa.Array]]:
    """Yield the first sheet in batches, with one string array per header. The first row is the header row."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_path, shared_strings = _read_sheet_path_and_shared_strings(archive)
        rows = (
            _parse_cells(row, shared_strings)
            for row in _iter_elements(archive, sheet_path, "row")
        )
        positions = {
            header: column for column, header in reversed(next(rows, {}).items())
        }
        for batch in batched(rows, _BATCH_ROWS):
            yield [
                pa.array([cells.get(pos) for cells in batch], pa.string())
                for pos in map(positions.get, headers)
            ]


def decode_workbooks(
    folder: SharedFolder, headers: Collection[str], paths: Batches
) -> Iterator[Columns]:
    """Decode the workbooks at ``paths`` into batches of file_path, problem and one string column per header.

    An unreadable file yields a single row with the error message in ``problem``, and none of its sheet rows.
    """
    for (path,) in iter_rows(paths):
        with folder.reading(path) as file:
            content = file.read()
        try:
            batches = list(read_sheet_columns(content, headers))
        except _WORKBOOK_READ_ERRORS as error:
            yield [path], [f"{type(error).__name__}: {error}"], *[[None]] * len(headers)
            continue
        for columns in batches:
            yield [path] * len(columns[0]), [None] * len(columns[0]), *columns
