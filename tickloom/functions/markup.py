"""Parse HTML tables into rows of cell text or into cells with grid positions.

Closing tags are optional, as they are in HTML. A flat first table is serialized to one delimited
string, so that tags, entities and whitespace are processed once per page rather than once per cell.
Only tables with spanning cells or nested tables need to be parsed tag by tag.
"""

import html
import re
from itertools import batched
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII record and unit separators. No HTML entity decodes to either of them.
_ROW_DELIMITER = "\x1e"
_CELL_DELIMITER = "\x1f"
# The maximum cell spans allowed by the HTML standard.
_MAX_SPANS = {"rowspan": 65534, "colspan": 1000}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_TAG_NAME_END = r"(?=[\s/>])"
_HIDDEN_MARKUP = (
    rf"(?is)<!--.*?(?:-->|\z)|<(script|style){_TAG_NAME_END}.*?(?:</\1\s*>|\z)"
)
_FIRST_TABLE = rf"(?is)<table{_TAG_NAME_END}{_ATTRIBUTES}>(.*?)(?:</table\s*>|\z)"
_NESTED_TABLE_OR_SPAN = rf"(?i)<table{_TAG_NAME_END}|(?:row|col)span\s*="
_ROW_START = rf"(?i)<tr{_TAG_NAME_END}{_ATTRIBUTES}>"
_CELL_START = rf"(?i)<t[dh]{_TAG_NAME_END}{_ATTRIBUTES}>"
_DELIMITERS = f"{_ROW_DELIMITER}{_CELL_DELIMITER}"
_AFTER_CELL = rf"(?i)</(?:t[dhr]|thead|tbody|tfoot)\s*>[^{_DELIMITERS}]*+"
_TAG = rf"""</?[A-Za-z](?:[^>={_DELIMITERS}]++|=\s*+(?:"[^"{_DELIMITERS}]*+"|'[^'{_DELIMITERS}]*+')?+)*+>"""

_TAG_PARTS = re.compile(rf"<(/?[A-Za-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)")
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_SPAN_VALUE = re.compile(r"""["']?\s*\+?0*([1-9][0-9]{0,5})""")
_CELL_TAGS = {"td", "th"}
_ROW_END_TAGS = {
    slash + name
    for name in ("tr", "thead", "tbody", "tfoot", "caption")
    for slash in ("", "/")
}
_CELL_END_TAGS = {"/td", "/th", *_ROW_END_TAGS}


class Cell(NamedTuple):
    """A table cell with its 1-based position, its row and column spans, and its raw text fragments."""

    table_no: int
    row: int
    column: int
    rowspan: int
    colspan: int
    pieces: list[str]

    def text(self) -> str:
        return html.unescape("".join(self.pieces))


def strip_hidden_markup(page: Column) -> Column:
    """Remove comments, scripts and styles from an HTML page."""
    return F.regexp_replace(page, _HIDDEN_MARKUP, "")


def collapse_whitespace(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{IsWhite_Space}++", " ")


def parse_table_cells(markup: str) -> list[Cell]:
    """Parse the cells of all top-level tables in the output of ``strip_hidden_markup``.

    A nested table only adds text to its enclosing cell. Each cell starts in the first column of its
    row that is not covered by a cell to its left or above.
    """
    cells, last_covered_row = [], {}
    depth = table_no = row = column = 0
    is_in_cell = False
    for tag, attributes, text in batched(_TAG_PARTS.split(markup)[1:], 3):
        tag = tag.lower()
        if tag == "table" and not depth:
            table_no = table_no + 1
            row = 0
            column = 0
            last_covered_row = {}
        depth = max(depth + (tag == "table") - (tag == "/table"), 0)
        if depth == 1 and (tag == "tr" or (tag in _CELL_TAGS and not column)):
            row, column = row + 1, 1
        elif depth == 1 and tag in _ROW_END_TAGS:
            column = 0
        if depth == 1 and tag in _CELL_TAGS:
            while last_covered_row.get(column, 0) >= row:
                column += 1
            cells.append(cell := Cell(table_no, row, column, *_spans(attributes), []))
            last_covered_row |= dict.fromkeys(
                range(column, column + cell.colspan), row + cell.rowspan - 1
            )
            is_in_cell = True
        elif not depth or (depth == 1 and tag in _CELL_END_TAGS):
            is_in_cell = False
        if is_in_cell:
            cells[-1].pieces.append(text)
    return cells


def _spans(attributes: str) -> list[int]:
    """Parse a cell's rowspan and colspan, each 1 unless a positive number. Duplicate attributes use the first value."""
    values = {
        name.lower(): value for name, value in reversed(_ATTRIBUTE.findall(attributes))
    }
    matches = {name: _SPAN_VALUE.match(values.get(name, "")) for name in _MAX_SPANS}
    return [
        min(int(match[1]), _MAX_SPANS[name]) if match else 1
        for name, match in matches.items()
    ]


def _serialize_first_table(markup: str) -> str:
    """Serialize the first table to a delimited string, repeating each cell's text in every position it spans."""
    rows: dict[int, dict[int, str]] = {}
    for cell in reversed(
        [cell for cell in parse_table_cells(markup) if cell.table_no == 1]
    ):
        text_by_column = dict.fromkeys(
            range(cell.column, cell.column + cell.colspan), cell.text()
        )
        for row in range(cell.row, cell.row + cell.rowspan):
            rows.setdefault(row, {}).update(text_by_column)

    def join_items(delimiter: str, items: dict[int, str]) -> str:
        return "".join(
            delimiter + items.get(index + 1, "")
            for index in range(max(items, default=0))
        )

    return join_items(
        _ROW_DELIMITER,
        {
            row: join_items(_CELL_DELIMITER, text_by_column)
            for row, text_by_column in rows.items()
        },
    )


def _decode_tables(flat: pd.Series, other: pd.Series) -> pd.Series:
    return other.map(_serialize_first_table, na_action="ignore").where(
        other.notna(), flat.map(html.unescape, na_action="ignore")
    )


def parse_first_table(page: Column) -> Column:
    """Parse the page's first table into an array of rows, each an array of cell text, header row first.

    The array is empty if the page has no table. A spanning cell is repeated in every position it
    covers, and gaps to its left are filled with empty strings.
    """
    visible_html = strip_hidden_markup(F.regexp_replace(page, f"[{_DELIMITERS}]", " "))
    table_html = F.regexp_extract(visible_html, _FIRST_TABLE, 1)
    delimited = F.regexp_replace(
        F.regexp_replace(table_html, _ROW_START, _ROW_DELIMITER),
        _CELL_START,
        _CELL_DELIMITER,
    )
    text = F.regexp_replace(F.regexp_replace(delimited, _AFTER_CELL, ""), _TAG, "")
    decoded = F.pandas_udf(_decode_tables, "string")(
        text, F.when(table_html.rlike(_NESTED_TABLE_OR_SPAN), visible_html)
    )

    def split_cells(row: Column) -> Column:
        return F.transform(
            _split_on_delimiter(row, _CELL_DELIMITER), lambda cell: F.trim(cell)
        )

    return F.transform(
        _split_on_delimiter(collapse_whitespace(decoded), _ROW_DELIMITER), split_cells
    )


def _split_on_delimiter(text: Column, delimiter: str) -> Column:
    """Split on the delimiter, dropping any text before its first occurrence, such as a caption."""
    return F.slice(F.split(text, delimiter), 2, 2**30)


def data_rows(table: Column) -> Column:
    """Return the rows below the header."""
    return F.slice(table, 2, 2**30)


def column_by_header(table: Column, header: str) -> Column:
    """Return the data cells of the first column whose header matches exactly, with null for missing cells."""
    index = F.array_position(F.get(table, 0), header).cast("int") - 1
    return F.transform(data_rows(table), lambda row: F.get(row, index))
