"""Helpers for building small xlsx files, plus a minimal reference parser."""

from __future__ import annotations

import html
import io
import re
from collections.abc import Mapping, Sequence
from string import ascii_uppercase
from zipfile import ZipFile

from salesmart.schemas import HEADERS, WORKBOOK_TABS
from tests.support.tables import parse_utc_timestamp

OOXML_BASE_URI = "http://schemas.openxmlformats.org"
SPREADSHEET_XMLNS = f'xmlns="{OOXML_BASE_URI}/spreadsheetml/2006/main"'
RELATIONSHIPS_NAMESPACE = f"{OOXML_BASE_URI}/officeDocument/2006/relationships"

Tabs = Mapping[str, Sequence[Sequence[object]] | str]


def xlsx_bytes(tabs: Tabs, *, shared: bool = False) -> bytes:
    """Serialize a workbook whose tabs are given as rows of values or as raw row XML."""
    shared_strings: list[str] = []

    def render_cell(address: str, value: object) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        runs = "".join(
            f"<r><t>{html.escape(run)}</t></r>" for run in (value[:1], value[1:])
        )
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is>{runs}</is></c>'
        shared_strings.append(f"<si>{runs}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number: int, values: Sequence[object]) -> str:
        cells = (
            render_cell(f"{letter}{row_number}", v)
            for letter, v in zip(ascii_uppercase, values)
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    parts = {}
    relationships = [("sharedStrings", "strings.xml")]
    sheet_elements = []
    for index, (name, rows) in enumerate(tabs.items()):
        part = f"xl/worksheets/sheet{len(tabs) - index}.xml"
        xml = (
            rows
            if isinstance(rows, str)
            else "".join(render_row(*r) for r in enumerate(rows, start=1))
        )
        parts[part] = (
            f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{xml}</sheetData></worksheet>"
        )
        sheet_elements.append(
            f'<sheet name="{html.escape(name)}" r:id="r{len(relationships)}"/>'
        )
        relationships.append(("worksheet", f"/{part}"))
    sheets = f"<sheets>{''.join(sheet_elements)}</sheets>"
    parts["xl/workbook.xml"] = (
        f'<workbook {SPREADSHEET_XMLNS} xmlns:r="{RELATIONSHIPS_NAMESPACE}">{sheets}</workbook>'
    )
    parts["xl/strings.xml"] = (
        f"<sst {SPREADSHEET_XMLNS}>{''.join(shared_strings)}</sst>"
    )
    parts["xl/_rels/workbook.xml.rels"] = _relationships_xml(relationships)
    parts["_rels/.rels"] = _relationships_xml([("officeDocument", "xl/workbook.xml")])

    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for part, xml in parts.items():
            archive.writestr(part, xml)
    return buffer.getvalue()


def _relationships_xml(relationships: Sequence[tuple[str, str]]) -> str:
    entries = "".join(
        f'<Relationship Id="r{n}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(relationships)
    )
    return f'<Relationships xmlns="{OOXML_BASE_URI}/package/2006/relationships">{entries}</Relationships>'


def sale(
    order_id: str | None, quantity: object = 1, price: object = 10, product: str = "p1"
) -> list:
    """Build a sales tab row dated 1 January 2021."""
    return [order_id, product, "l1", "e1", "c1", 44197, quantity, price]


def make_workbook_tabs(
    extra_rows: Mapping[str, Sequence[Sequence[object]]],
) -> dict[str, list]:
    """Build all eight tabs with headers, one record per master data tab and `extra_rows` by tab."""
    master_rows = {
        "Products": [["p1", "Item 1", 6, 10, 0, 10, 0]],
        "Locations": [
            ["l1", "Town 1", "North", "XB", "Upland", 31.5, -40.25, 900, 300, 50_000]
        ],
        "Customers": [["c1", "Ash"]],
        "Sales People": [["e1", "Seller 1"]],
    }
    return {
        tab: [
            list(HEADERS[sheet].values()),
            *master_rows.get(tab, ()),
            *extra_rows.get(tab, ()),
        ]
        for sheet, tabs in WORKBOOK_TABS.items()
        for tab in tabs
    }


def make_upload_row(
    file_id: int, content: Tabs | bytes | None, path: str = "", day: int = 1
) -> dict:
    """Build a `workbook_files` row, modified on the given day of May 2023."""
    return {
        "file_id": file_id,
        "file_path": path or f"branch-{file_id}.xlsx",
        "modified_at": parse_utc_timestamp(f"2023-05-{day:02}"),
        "file_bytes": xlsx_bytes(content) if isinstance(content, Mapping) else content,
    }


def parse_cells_with_regex(
    content: bytes,
) -> dict[str, dict[tuple[int, int], str | float]]:
    """Extract cell values by tab and (row, column) using regexes. Only handles simple workbook XML."""
    with ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(xml: str) -> str:
        return html.unescape(re.sub("<[^>]*>", "", xml))

    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
    )
    targets = dict(
        re.findall('Id="(.*?)".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"])
    )
    tabs = {}
    for name, rel_id in re.findall(
        '<sheet name="(.*?)".*?r:id="(.*?)"', parts["xl/workbook.xml"]
    ):
        cells = tabs[name] = {}
        pattern = r'<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>'
        for letter, row, attrs, xml in re.findall(
            pattern, parts[f"xl/{targets[rel_id]}"], re.S
        ):
            if value := extract_text(
                shared_strings[int(extract_text(xml))] if 't="s"' in attrs else xml
            ):
                cells[int(row), ord(letter) - 64] = (
                    value if "t=" in attrs else float(value)
                )
    return tabs
