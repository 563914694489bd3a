"""Request bodies for binary payloads (audio, documents) sent to an endpoint."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from supportlens.functions.columns import col_


def b64(content: str | Column) -> Column:
    """Standard padded base64 without line breaks."""
    return F.regexp_replace(F.base64(col_(content)), r"[\r\n]", "")


def body_int_column(encoded: Column) -> Column:
    """``{"dataframe_split": {"columns": [0], "data": [[b64]]}}``, compact."""
    return F.concat(F.lit('{"dataframe_split":{"columns":[0],"data":[["'), encoded, F.lit('"]]}}'))


def body_str_column(encoded: Column) -> Column:
    """As ``body_int_column`` with the column named by the string "0"."""
    return F.concat(F.lit('{"dataframe_split":{"columns":["0"],"data":[["'), encoded, F.lit('"]]}}'))


def body_inputs(encoded: Column) -> Column:
    """``{"inputs": [b64]}``, compact."""
    return F.concat(F.lit('{"inputs":["'), encoded, F.lit('"]}'))


def request_shapes(encoded: Column) -> list[Column]:
    """The three accepted request bodies, in the order they are tried."""
    return [body_int_column(encoded), body_str_column(encoded), body_inputs(encoded)]
