"""Scalar column helpers shared by the operators."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Maximal runs of Unicode letters or digits; the token definition used by
# every lexical operator (retrieval, metrics, similarity).
TOKEN_REGEX = r"([\p{L}\p{N}]+)"

# Stopwords removed before the lexical quality metrics compare token sets.
METRIC_STOPWORDS = (
    "a an and are as at be by can do for from how i if in is it my of on or "
    "the this to what with you your"
).split()

MICROS_PER_DAY = 86_400_000_000


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def ntz_micros(ntz: str | Column) -> Column:
    """Microseconds since the epoch of a zone-less timestamp read as UTC wall
    time, computed without the session time zone."""
    value = col_(ntz)
    seconds = (F.unix_date(value.cast("date")).cast("long") * 86_400
               + F.hour(value) * 3600 + F.minute(value) * 60 + F.second(value))
    fraction = F.date_format(value, "SSSSSS").cast("long")
    return seconds * 1_000_000 + fraction


def wall_clock_micros(ntz: str | Column, zone: str) -> Column:
    """The instant of a wall-clock time in ``zone``, as epoch microseconds.

    Java zone rules apply: an ambiguous time in the autumn repeat hour is read
    as daylight time, a time in the spring gap moves one hour later.
    """
    return ntz_micros(F.convert_timezone(F.lit(zone), F.lit("UTC"), col_(ntz)))




def tokens(text: str | Column) -> Column:
    """Lower-cased letter-or-digit runs, in order, repeats kept; [] for null."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(col_(text)), F.lit(TOKEN_REGEX), 1),
        F.array().cast("array<string>"),
    )


def token_set(text: str | Column, stopwords: list[str] | None = None) -> Column:
    """Distinct tokens, optionally without stopwords."""
    toks = F.array_distinct(tokens(text))
    if stopwords:
        stop = F.array(*[F.lit(w) for w in stopwords])
        toks = F.array_except(toks, stop)
    return toks


def trimmed_lower(c: str | Column) -> Column:
    return F.lower(F.trim(col_(c)))


def join_text(items: str | Column, sep: str = "\n\n") -> Column:
    """Join non-null strings with ``sep``; a null or empty list gives ''."""
    return F.coalesce(F.concat_ws(sep, col_(items)), F.lit(""))


def prompt_column(instruction: str, text: str | Column) -> Column:
    """Instruction immediately followed by the text; null text gives null.

    Plain concatenation, so percent signs and braces in either part are kept.
    """
    return F.concat(F.lit(instruction), col_(text))




_SPACE_RUN = re.compile(r"\s+")


def _normalise(value, casefold: bool):
    if value is None:
        return None
    text = _SPACE_RUN.sub(" ", value.strip())
    text = unicodedata.normalize("NFC", text)
    return text.casefold() if casefold else text


@F.pandas_udf(T.StringType())
def _clean_name(values: pd.Series) -> pd.Series:
    return values.map(lambda v: _normalise(v, False), na_action="ignore")


@F.pandas_udf(T.StringType())
def _name_key(values: pd.Series) -> pd.Series:
    return values.map(lambda v: _normalise(v, True), na_action="ignore")


def clean_name(c: str | Column) -> Column:
    """Trim, collapse white-space runs to one space, Unicode NFC; case kept.

    Spark has no Unicode normalisation function, so this runs as an
    Arrow-batched pandas UDF.
    """
    return _clean_name(col_(c))


def name_key(c: str | Column) -> Column:
    """``clean_name`` then case-folded: the key that matches namesakes."""
    return _name_key(col_(c))




def map_distinct(df, column: str, fn, out: str):
    """Adds ``out = fn(column)`` computing ``fn`` once per distinct value.

    For Python-backed column functions over repetitive values (names,
    titles): the distinct values are mapped and joined back on the value, so
    the Python work scales with the number of distinct values.
    """
    values = df.select(F.col(column).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    mapped = values.select("_v", fn(F.col("_v")).alias(out))
    return df.join(mapped, df[column].eqNullSafe(mapped["_v"]), "left").drop("_v")
