"""Decode the stored cell values of xlsx files into Arrow batches, ignoring styles and formulas.

This is the only sales code that runs in Python on the executors. It imports nothing from the rest
of the package so that it can be serialized with the task.
"""

from __future__ import annotations

import io
import posixpath
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice, product
from string import ascii_uppercase
from xml.etree import ElementTree
from xml.parsers import expat
from zipfile import BadZipFile, ZipFile

import pyarrow as pa

MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384
ROWS_PER_RECORD = 1000
RECORDS_PER_BATCH = 10
CHARACTER_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")
# Exceptions that the zip and XML readers raise on corrupt or non-xlsx input.
CORRUPT_FILE_ERRORS = (
    BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
    ElementTree.ParseError,
    expat.ExpatError,
    LookupError,
    ValueError,
)


def decode_files(
    batches: Iterable[pa.RecordBatch],
    tabs: re.Pattern[str],
    headers_only: bool,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Replace `file_bytes` with the decoded `schema` columns. Corrupt files set only `problem`."""
    column_indexes = _column_indexes()
    for batch in batches:
        metadata = batch.drop_columns(["file_bytes"])
        for index, content in enumerate(batch["file_bytes"]):
            records = _iter_records(content.as_py(), tabs, headers_only, column_indexes)
            decoded_batches = []
            try:
                while chunk := list(islice(records, RECORDS_PER_BATCH)):
                    decoded_batches.append(pa.RecordBatch.from_pylist(chunk, schema))
            except CORRUPT_FILE_ERRORS as error:
                error_record = {"problem": f"{type(error).__name__}: {error}"}
                decoded_batches = [pa.RecordBatch.from_pylist([error_record], schema)]
            for decoded in decoded_batches:
                passthrough = [
                    pa.repeat(column[index], len(decoded))
                    for column in metadata.columns
                ]
                yield pa.record_batch(
                    passthrough + decoded.columns, metadata.schema.names + schema.names
                )


def _iter_records(
    content: bytes | None,
    tabs: re.Pattern[str],
    headers_only: bool,
    column_indexes: dict[str, int],
) -> Iterator[dict]:
    """Yield the matching tabs' non-empty rows in chunks, then one record with all their headers."""
    if content is None:
        raise ValueError("the file has no content")
    with ZipFile(io.BytesIO(content)) as archive:
        if corrupt_member := archive.testzip():
            raise BadZipFile(f"{corrupt_member} is damaged")
        workbook_part = dict(_read_relationships(archive, "").values())[
            "officeDocument"
        ]
        relationships = _read_relationships(archive, workbook_part)
        strings_part = dict(relationships.values()).get("sharedStrings")
        strings = (
            list(map(_text, _iter_elements(archive, strings_part, "si")))
            if strings_part
            else []
        )

        tab_headers = {}
        sheets = ElementTree.fromstring(archive.read(workbook_part)).findall(
            "{*}sheets/{*}sheet"
        )
        if not sheets:
            raise ValueError("the file has no sheets")
        for sheet in sheets:
            attributes = {key.rpartition("}")[2]: value for key, value in sheet.items()}
            name, (_, part) = (
                _unescape(attributes["name"]),
                relationships[attributes["id"]],
            )
            if not tabs.fullmatch(name):
                expat.ParserCreate().ParseFile(archive.open(part))
                continue
            headers, rows = [], _iter_rows(
                _iter_elements(archive, part, "row"), strings, column_indexes
            )
            while chunk := list(islice(rows, ROWS_PER_RECORD)):
                headers = next(
                    (row["cells"] for row in chunk if row["row_no"] == 1), headers
                )
                if not headers_only:
                    yield {"sheet_name": name, "headers": headers, "rows": chunk}
            tab_headers[name] = [header for header in headers if header]
        yield {"tab_headers": tab_headers}


def _read_relationships(archive: ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Map each relationship id of a part to its type and target archive member."""
    folder, name = posixpath.split(part)
    root = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        relationship.attrib["Id"]: (
            posixpath.basename(relationship.attrib["Type"]),
            posixpath.normpath(
                posixpath.join(folder, relationship.attrib["Target"])
            ).lstrip("/"),
        )
        for relationship in root
    }


def _iter_elements(
    archive: ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the `tag` elements of an XML part, clearing each after use to limit memory."""
    suffix = "}" + tag
    for _, element in ElementTree.iterparse(archive.open(part)):
        if element.tag.endswith(suffix):
            yield element
            element.clear()


def _iter_rows(
    rows: Iterable[ElementTree.Element],
    shared_strings: list[str],
    column_indexes: dict[str, int],
) -> Iterator[dict]:
    """Yield non-empty rows' cells by position. Rows or cells with no address use the next index."""
    row_no = 0
    for row in rows:
        row_no = int(row.get("r", row_no + 1))
        if not 1 <= row_no <= MAX_ROWS:
            raise ValueError(f"there is no row {row_no}")
        namespace = row.tag.removesuffix("row")
        values, index = {}, -1
        for cell in row.findall(namespace + "c"):
            address = cell.get("r")
            cell_type = cell.get("t", "n")
            index = (
                column_indexes[address.rstrip("0123456789")] if address else index + 1
            )
            text = cell.findtext(namespace + "v")
            if cell_type == "inlineStr":
                text = "".join(map(_text, cell.findall(namespace + "is")))
            elif text and cell_type != "n":
                text = (
                    shared_strings[int(text)] if cell_type == "s" else _unescape(text)
                )
            if text:
                values[index] = (text, cell_type == "n")
        if values:
            cells, is_number = zip(
                *(values.get(i, (None, None)) for i in range(max(values) + 1))
            )
            yield {"row_no": row_no, "cells": cells, "is_number": is_number}


def _column_indexes() -> dict[str, int]:
    """Map each Excel column name (A to Z, then AA, AB and so on) to its zero-based index."""
    names = (
        "".join(letters)
        for n in (1, 2, 3)
        for letters in product(ascii_uppercase, repeat=n)
    )
    return dict(zip(names, range(MAX_COLUMNS)))


def _text(item: ElementTree.Element) -> str:
    """Return a string item's plain text or joined rich text runs, excluding phonetic guides."""
    namespace = item.tag[: item.tag.index("}") + 1]
    texts = (
        node.findtext(namespace + "t", "")
        for node in (item, *item.findall(namespace + "r"))
    )
    return _unescape("".join(texts))


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    code_units = CHARACTER_ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
