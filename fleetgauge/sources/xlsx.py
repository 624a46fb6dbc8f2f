"""Read the stored cell values of ``.xlsx`` files (ECMA-376) inside a Spark task.

This module imports nothing from the package, so Spark can serialize it by value for executors.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched, islice
from xml.etree.ElementTree import Element, ParseError, iterparse

import pyarrow as pa

# Columns that decoding appends to each file's key columns.
DECODED_FIELDS = pa.schema(
    {
        "sheet_no": pa.int32(),
        "sheet": pa.string(),
        "row_no": pa.int32(),
        "col_no": pa.int32(),
        "cell": pa.string(),
        "reason": pa.string(),
    }
)
ROWS_PER_BATCH = 50_000
ZIP_SIGNATURE = b"PK"

_CELL_ADDRESS = re.compile(r"([A-Z]{1,3})([0-9]{1,7})")
_CHARACTER_ESCAPES = re.compile(r"(?:_x[0-9A-Fa-f]{4}_)+")

# Exceptions that reading a corrupt archive or part can raise.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def _local_name(name: str) -> str:
    """Strip the XML namespace, which differs between the strict and transitional formats."""
    return name.rpartition("}")[2]


def _iter_elements(archive: zipfile.ZipFile, part: str, name: str) -> Iterator[Element]:
    with archive.open(part) as stream:
        for _, element in iterparse(stream):
            if _local_name(element.tag) == name:
                yield element
                element.clear()


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Map each relationship id of ``part`` to its type and target path."""
    folder, name = posixpath.split(part)
    relationships = {}
    for rel in _iter_elements(
        archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        relationships[rel.attrib["Id"]] = (
            posixpath.basename(rel.attrib["Type"]),
            target,
        )
    return relationships


def _unescape(text: str) -> str:
    def decode_escapes(match: re.Match) -> str:
        return bytes.fromhex(re.sub("[_x]", "", match[0])).decode(
            "utf-16-be", "replace"
        )

    return _CHARACTER_ESCAPES.sub(decode_escapes, text) if "_x" in text else text


def _parse_rich_text(item: Element) -> str:
    """Concatenate the text of a string item and its runs, excluding phonetic guides."""
    return "".join(
        (
            _unescape(child.text or "")
            if _local_name(child.tag) == "t"
            else _parse_rich_text(child)
        )
        for child in item
        if _local_name(child.tag) in ("t", "r")
    )


def _parse_cell_value(cell: Element, shared_strings: list[str]) -> str:
    for child in cell:
        tag = _local_name(child.tag)
        if tag == "is":
            return _parse_rich_text(child)
        if tag == "v" and child.text:
            is_shared = cell.get("t") == "s"
            return (
                shared_strings[int(child.text)] if is_shared else _unescape(child.text)
            )
    return ""


def _position(address: str) -> tuple[int, int]:
    match = _CELL_ADDRESS.fullmatch(address)
    if not match:
        raise ValueError(f"bad cell address {address!r}")
    col_no = 0
    for letter in match[1]:
        col_no = col_no * 26 + ord(letter) - ord("A") + 1
    return int(match[2]), col_no


def _iter_sheet_cells(
    archive: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> Iterator[tuple[int, int, str]]:
    """Yield a sheet's non-empty cells. A row or cell with no address follows the previous one."""
    row_no = 0
    for row in _iter_elements(archive, part, "row"):
        row_no = _position(f"A{row.get('r', row_no + 1)}")[0]
        col_no = 0
        for cell in row:
            address = cell.get("r")
            row_no, col_no = _position(address) if address else (row_no, col_no + 1)
            if value := _parse_cell_value(cell, shared_strings):
                yield row_no, col_no, value


def _iter_workbook_cells(content: bytes) -> Iterator[tuple[int, str, int, int, str]]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook = dict(_read_relationships(archive, "").values())["officeDocument"]
        relationships = _read_relationships(archive, workbook)
        strings_part = dict(relationships.values()).get("sharedStrings")
        items = _iter_elements(archive, strings_part, "si") if strings_part else ()
        shared_strings = [_parse_rich_text(item) for item in items]
        for sheet_no, sheet in enumerate(
            _iter_elements(archive, workbook, "sheet"), start=1
        ):
            attributes = {_local_name(key): value for key, value in sheet.items()}
            name, (_, part) = (
                _unescape(attributes["name"]),
                relationships[attributes["id"]],
            )
            for cell in _iter_sheet_cells(archive, part, shared_strings):
                yield sheet_no, name, *cell


def decode_workbook(content: bytes | None) -> Iterable[tuple]:
    """Decode a file into :data:`DECODED_FIELDS` rows: one per cell, or a single error row.

    Any corruption invalidates the whole file. To avoid buffering every cell in memory, a file
    with more cells than one batch is read twice: first to validate it, then to emit its rows.
    """
    if content is None:
        reason = "no content"
    elif not content:
        reason = "empty file"
    else:
        try:
            cells = _iter_workbook_cells(content)
            if first_batch := list(islice(cells, ROWS_PER_BATCH)):
                n_remaining = sum(1 for _ in cells)
                return (
                    (*cell, None)
                    for cell in (
                        _iter_workbook_cells(content) if n_remaining else first_batch
                    )
                )
            reason = "no cell holds a value"
        except _DAMAGE as error:
            error_kind = (
                "damaged workbook"
                if content.startswith(ZIP_SIGNATURE)
                else "not a workbook"
            )
            reason = f"{error_kind}: {ascii(error)}"
    return [(None, None, None, None, None, reason)]


def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each row's ``file_bytes`` into decoded rows, repeating the other columns."""
    for file_batch in batches:
        rows = (
            (file_index, *row)
            for file_index, content in enumerate(file_batch.column("file_bytes"))
            for row in decode_workbook(content.as_py())
        )
        for chunk in batched(rows, ROWS_PER_BATCH):
            file_indices, *columns = zip(*chunk, strict=True)
            batch = file_batch.drop_columns("file_bytes").take(list(file_indices))
            for field, values in zip(DECODED_FIELDS, columns, strict=True):
                batch = batch.append_column(field, pa.array(values, field.type))
            yield batch
