"""Builders for small XLSX workbooks, and a reference reader that shares no code with the library."""

import io
import re
import zipfile
from collections import defaultdict
from collections.abc import Mapping, Sequence
from xml.dom import minidom
from xml.sax.saxutils import escape, quoteattr

from tests.support.compare import fetch_sql_rows

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def zip_parts(parts: Mapping[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def _relationships_xml(targets: Sequence[tuple[str, str]]) -> str:
    relationships = "".join(
        f'<Relationship Id="r{i}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for i, (rel_type, target) in enumerate(targets)
    )
    return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{relationships}</Relationships>'


def workbook_from_xml(sheets: Mapping[str, str], shared_strings: str = "") -> bytes:
    """Build a workbook from each sheet's ``row`` elements, numbering parts in reverse sheet order."""
    paths = [f"xl/worksheets/sheet{len(sheets) - i}.xml" for i in range(len(sheets))]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(n)} r:id="r{i}"/>' for i, n in enumerate(sheets)
    )
    targets = [("worksheet", f"/{path}") for path in paths] + [
        ("sharedStrings", "strings.xml")
    ]
    parts = {
        "_rels/.rels": _relationships_xml([("officeDocument", "xl/workbook.xml")]),
        "xl/_rels/workbook.xml.rels": _relationships_xml(targets),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/strings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    for path, rows in zip(paths, sheets.values(), strict=True):
        parts[path] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'
        )
    return zip_parts(parts)


def workbook(**sheets: Sequence[str]) -> bytes:
    """Build a workbook with the given values in the first column of each sheet."""
    row_template = (
        '<row r="{0}"><c r="A{0}" t="inlineStr"><is><t>{1}</t></is></c></row>'
    )
    return workbook_from_xml(
        {
            name: "".join(
                row_template.format(n, escape(text))
                for n, text in enumerate(texts, start=1)
            )
            for name, texts in sheets.items()
        }
    )


def grid_workbook(**sheets: Sequence[Sequence[str]]) -> bytes:
    """Build a workbook with the given rows in each sheet, starting at cell A1."""
    cell_template = '<c t="inlineStr"><is><t>{}</t></is></c>'

    def render_row(texts: Sequence[str]) -> str:
        return f"<row>{''.join(cell_template.format(escape(text)) for text in texts)}</row>"

    return workbook_from_xml(
        {name: "".join(map(render_row, rows)) for name, rows in sheets.items()}
    )


def _element_text(element, tag: str) -> str:
    return "".join(
        n.data for e in element.getElementsByTagName(tag) for n in e.childNodes
    )


def _cell_position(cell) -> tuple[int, int]:
    """Return a cell's row and column from its A1 reference, falling back to its XML position."""
    if not cell.hasAttribute("r"):
        return tuple(
            e.parentNode.childNodes.index(e) + 1 for e in (cell.parentNode, cell)
        )
    letters, row_no = re.fullmatch(r"(\D+)(\d+)", cell.getAttribute("r")).groups()
    return int(row_no), sum(
        (ord(c) - 64) * 26**power for power, c in enumerate(reversed(letters))
    )


def read_cells(content: bytes | None) -> list[tuple]:
    """Parse a standard workbook into ``(sheet_no, sheet, row_no, col_no, cell)`` tuples."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
    except zipfile.BadZipFile:
        return []

    def read_elements(part: str, tag: str):
        part = part[1:] if part.startswith("/") else f"xl/{part}"
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    targets, shared_strings, cells = {}, [], []
    for rel in read_elements("_rels/workbook.xml.rels", "Relationship"):
        targets[rel.getAttribute("Id")] = rel.getAttribute("Target")
        if rel.getAttribute("Type").endswith("sharedStrings"):
            shared_strings = [
                _element_text(item, "t")
                for item in read_elements(rel.getAttribute("Target"), "si")
            ]
    for sheet_no, sheet in enumerate(read_elements("workbook.xml", "sheet"), start=1):
        for cell in read_elements(targets[sheet.getAttribute("r:id")], "c"):
            text = _element_text(cell, "v") + _element_text(cell, "t")
            text = shared_strings[int(text)] if cell.getAttribute("t") == "s" else text
            if text:
                cells.append(
                    (sheet_no, sheet.getAttribute("name"), *_cell_position(cell), text)
                )
    return cells


def decode_inbox(input_dir: str) -> dict[tuple, list[tuple]]:
    """Return the cells of every workbook version in ``workbook_files``, oldest first."""
    versions = fetch_sql_rows(
        input_dir, "SELECT DISTINCT * FROM workbook_files ORDER BY modified_at"
    )
    return {tuple(version): read_cells(content) for *version, content in versions}


def reference_merge(input_dir: str) -> tuple[dict, dict]:
    """Upsert inbox workbooks into the stored cells and return each file's cells and merge action."""
    existing_cells = defaultdict(list)
    for row in fetch_sql_rows(input_dir, "FROM sheet_cells"):
        existing_cells[row[:3]].append(row[3:])
    merged = dict(existing_cells)
    actions = dict.fromkeys(existing_cells, "kept")
    for version, cells in decode_inbox(input_dir).items():
        if cells:
            merged[version[:3]] = [cell[1:] for cell in cells]
            actions[version[:3]] = (
                "replaced" if version[:3] in existing_cells else "added"
            )
    return merged, actions


def reference_inbox_status(versions: dict[tuple, list[tuple]]) -> list[tuple]:
    """Return each file's version count, unreadable count, and latest readable mtime and cell count."""
    status = {}
    for (*file_key, modified_at), cells in versions.items():
        version_count, unreadable_count, *latest_readable = status.get(
            tuple(file_key), (0, 0, None, None)
        )
        latest_readable = (modified_at, len(cells)) if cells else latest_readable
        status[tuple(file_key)] = (
            version_count + 1,
            unreadable_count + (not cells),
            *latest_readable,
        )
    return [(*file_key, *row) for file_key, row in status.items()]
