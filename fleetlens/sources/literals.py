"""Small frames of configuration rows built inside the JVM.

Catalogs, mappings and reports are a handful of rows. Building them from SQL literals keeps
them out of Python workers and lets Catalyst fold them like any constant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string


def rows_frame(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """A DataFrame of ``rows`` with the DDL ``schema`` (for example ``"name string, n bigint"``)."""
    st = _parse_datatype_string(schema)
    if not isinstance(st, StructType):
        raise ValueError(f"not a row schema: {schema}")
    fields = st.fields
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    args = {}
    tuples = []
    for i, row in enumerate(rows):
        if len(row) != len(fields):
            raise ValueError(f"row {i} has {len(row)} values for {len(fields)} columns")
        marks = []
        for j, v in enumerate(row):
            key = f"p{i}_{j}"
            args[key] = v
            marks.append(f"CAST(:{key} AS {fields[j].dataType.simpleString()})")
        tuples.append("(" + ", ".join(marks) + ")")
    names = ", ".join(f"c{j}" for j in range(len(fields)))
    df = spark.sql(f"SELECT * FROM VALUES {', '.join(tuples)} AS t({names})", args=args)
    return df.select(*[F.col(f"c{j}").alias(f.name) for j, f in enumerate(fields)])
