"""Split RFC 4180 CSV text into records and cells.

A quote only opens a quoted field at the start of a cell, so the inch mark in ``15"`` is a literal.
All quantifiers are possessive, so matching takes linear time and constant stack for any cell length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    decode,
    is_valid_utf8,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    when,
)

_CELL = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
_RECORD = rf"(?:\A\x{{FEFF}})?+((?=[^\r\n]){_CELL}(?:,{_CELL})*+)"
_CLOSED_CELL = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,\r\n]*+'

# Windows-1252 differs from Latin-1 by mapping most of 0x80-0x9F to printable characters, such as the euro sign.
_WINDOWS_CHARACTERS = {
    chr(code): bytes([code]).decode("cp1252", "ignore") or chr(code)
    for code in range(0x80, 0xA0)
}


def decode_line(line: Column) -> Column:
    """Return a valid UTF-8 line unchanged; otherwise decode it as Windows-1252, as saved by spreadsheets.

    Spark would substitute the same replacement character for every accent, making distinct values equal.
    """
    latin1_text = decode(line.cast("binary"), "ISO-8859-1")
    cp1252_text = translate(
        latin1_text, "".join(_WINDOWS_CHARACTERS), "".join(_WINDOWS_CHARACTERS.values())
    )
    return when(is_valid_utf8(line), line).otherwise(cp1252_text)


def ends_inside_quotes(text: Column) -> Column:
    """Check whether text that starts at a record boundary ends inside an unclosed quoted field."""
    return text.contains('"') & ~text.rlike(
        rf"\A\x{{FEFF}}?+{_CLOSED_CELL}(?:[,\r\n]{_CLOSED_CELL})*+\z"
    )


def split_lines(text: Column) -> Column:
    """Split text that ends in a line break into lines, keeping the line endings."""
    return regexp_extract_all(text, lit(r"[^\r\n]*+(?:\r\n?|\n)"), 0)


def split_records(text: Column | str) -> Column:
    """Split a file into records, dropping line endings, empty lines and any byte order mark."""
    return regexp_extract_all(text, lit(_RECORD), 1)


def first_record(text: Column | str) -> Column:
    """Return a file's header record, or an empty string if it has none."""
    return regexp_extract(text, _RECORD, 1)


def split_cells(record: Column) -> Column:
    """Split a record into cells, unquoted but not trimmed."""
    raw_cells = regexp_extract_all(concat(record, lit(",")), lit(f"({_CELL}),"), 1)
    return (
        when(record.contains('"'), transform(raw_cells, _unquote))
        .when(record != "", split(record, ","))
        .otherwise(array())
    )


def _unquote(cell: Column) -> Column:
    unquoted = regexp_replace(cell, r'(?s)^"(.*)"', "$1")
    return when(cell.startswith('"'), replace(unquoted, lit('""'), lit('"'))).otherwise(
        cell
    )
