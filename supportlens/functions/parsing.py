"""Column expressions for parsing text records: decoding, header fields, times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlens.functions.columns import col_


def with_header(files: DataFrame, labels: dict[str, str]) -> DataFrame:
    """``path``, the decoded ``_text`` of each file, and a column for each labelled header field.

    They come from generators of one row, as Spark would otherwise decode a file and
    search for its header again for each use of a field.
    """
    def once(value: Column) -> Column:
        return F.explode(F.array(value))

    text = files.select("path", once(decode_utf8("content")).alias("_text"))
    header = text.select("path", "_text", once(header_block("_text")).alias("_header"))
    fields = F.struct(*[header_field("_header", label).alias(name) for name, label in labels.items()])
    return header.select("path", "_text", once(fields).alias("_fields")).select("path", "_text", "_fields.*")


def decode_utf8(content: str | Column) -> Column:
    """Bytes to text: invalid UTF-8 replaced by U+FFFD, a leading BOM dropped,
    CRLF read as LF."""
    text = F.make_valid_utf8(col_(content).cast("string"))
    text = F.regexp_replace(text, r"^\x{FEFF}", "")
    return F.regexp_replace(text, r"\r\n", "\n")


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (not only spaces)."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def blank_to_null(c: str | Column) -> Column:
    value = col_(c)
    return F.when(value != "", value)


def header_block(text: str | Column) -> Column:
    """The lines before the first line that is exactly ``---`` (all lines if none)."""
    t = F.concat(F.lit("\n"), col_(text))
    has_rule = t.rlike(r"\n---(\n|$)")
    return F.when(has_rule, F.regexp_extract(t, r"(?s)^\n(.*?)\n---(?:\n|$)", 1)).otherwise(
        F.regexp_extract(t, r"(?s)^\n(.*)$", 1))


def after_rule(text: str | Column) -> Column:
    """Everything after the first line that is exactly ``---``; null if none."""
    t = F.concat(F.lit("\n"), col_(text))
    return F.when(t.rlike(r"\n---(\n|$)"), F.regexp_extract(t, r"(?s)\n---(?:\n|$)(.*)$", 1))


def header_field(header: str | Column, label: str) -> Column:
    """Value after the first colon of the first line starting with ``label``;
    trimmed, empty or absent gives null."""
    pattern = r"(?m)^" + _escape(label) + r"[^:\n]*:([^\n]*)"
    raw = F.regexp_extract(col_(header), pattern, 1)
    return blank_to_null(strip_ws(raw))


def section_after(text: str | Column, marker: str) -> Column:
    """Text after the line ``marker`` and the ``---`` line after it, up to the
    next line that is exactly ``---`` or the end; trimmed; null when absent."""
    t = F.concat(F.lit("\n"), col_(text))
    # The line feed after a rule may begin the next one. Lines are passed by a plain ".*?", as a
    # repeated group would take a stack frame for each of them.
    head = r"(?s)\n" + _escape(marker) + r"\n(?:.*?\n)??---(?=\n|$)"
    present = t.rlike(head)
    body = F.regexp_extract(t, head + r"(.*?)(?:\n---(?:\n|$)|$)", 1)
    return F.when(present, strip_ws(body))


def parse_ntz(c: str | Column, fraction: str = "optional", sep: str = " ") -> Column:
    """Parse ``yyyy-MM-dd<sep>HH:mm:ss[.ffffff]`` as a zone-less timestamp.

    ``fraction`` is 'required' (exactly six digits), 'optional' (one to six
    digits) or 'none'. Text of another shape, or an impossible date, gives null.
    """
    frac = {"required": r"\.\d{6}", "optional": r"(?:\.\d{1,6})?", "none": ""}[fraction]
    pattern = r"^(\d{4})-(\d{2})-(\d{2})" + sep + r"(\d{2}):(\d{2}):(\d{2}" + frac + r")$"
    v = col_(c)
    def part(i):
        return F.regexp_extract(v, pattern, i)

    ok = v.rlike(pattern)
    return F.when(ok, F.try_make_timestamp_ntz(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        part(4).cast("int"), part(5).cast("int"), part(6).cast("decimal(8,6)")))


def _escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\-/" else ch for ch in text)
