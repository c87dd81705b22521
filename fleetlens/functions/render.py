"""Rendering of cell values as monitoring item text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def render_value(col: Column, dtype: T.DataType) -> Column:
    """A cell as item text: NULL, empty text, zero and false become ``0``; true becomes ``True``.

    Integers and decimals print as plain digits (decimals keep their scale), text as stored.
    The test for "empty" comes before the cast, so the rule depends on the type, not on the text.
    """
    if isinstance(dtype, T.BooleanType):
        return F.when(col, F.lit("True")).otherwise(F.lit("0"))
    if isinstance(dtype, _INTEGRAL + (T.DecimalType, T.FloatType, T.DoubleType)):
        return F.when(col.isNull() | (col == 0), F.lit("0")).otherwise(col.cast("string"))
    if isinstance(dtype, T.StringType):
        return F.when(col.isNull() | (col == ""), F.lit("0")).otherwise(col)
    return F.coalesce(col.cast("string"), F.lit("0"))


def render_integer(col: Column) -> Column:
    """An integer count or size as item text, NULL and zero as ``0``."""
    return render_value(col, T.LongType())


def sender_field(col: Column) -> Column:
    """A field of a sender input line, double-quoted when it holds a space or a double quote."""
    escaped = F.replace(F.replace(col, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    return F.when(col.contains(" ") | col.contains('"'), F.concat(F.lit('"'), escaped, F.lit('"'))).otherwise(col)
