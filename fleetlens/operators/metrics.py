"""Monitoring items and discovery documents built from query results.

A metric definition pairs a key template with a source. ``?col`` in a template takes that
column's rendered value and a bare ``?`` takes the name of the value column, so one source row
with several value columns yields one item per value column. All reshaping is a single
``unpivot`` over the source, so many metrics from one query scan it once.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.render import render_value, sender_field
from fleetlens.session import run_dir
from fleetlens.sources.literals import rows_frame

ITEM_SCHEMA = "host string, key string, value string, error string"


def _template_segments(template: str, columns: list[str]) -> list[tuple[str, str]]:
    """Split a key template into ('text', s), ('col', name) and ('value', '') pieces.

    ``?`` followed by a column name (ignoring case, longest name first) refers to that column;
    any other ``?`` stands for the value column's name. The template is read in one pass, so a
    ``?`` inside a substituted value is never replaced again.
    """
    by_len = sorted(columns, key=len, reverse=True)
    out: list[tuple[str, str]] = []
    buf = []
    i = 0
    while i < len(template):
        ch = template[i]
        if ch == "?":
            rest = template[i + 1:].lower()
            hit = next((c for c in by_len if c and rest.startswith(c.lower())), None)
            if buf:
                out.append(("text", "".join(buf)))
                buf = []
            if hit is not None:
                out.append(("col", hit))
                i += 1 + len(hit)
                continue
            out.append(("value", ""))
        else:
            buf.append(ch)
        i += 1
    if buf:
        out.append(("text", "".join(buf)))
    return out


def column_roles(source_columns: list[str], template: str, listed: list[str] | None = None) -> list[tuple[str, str, int]]:
    """``(column_name, role, position)`` for the listed columns of a source.

    A listed column is a key part when the template holds ``?`` and its name (ignoring case); the
    others are values. A listed column the source lacks has role ``missing``.
    """
    listed = list(source_columns) if listed is None else listed
    lower = {c.lower(): c for c in source_columns}
    present = [lower[c.lower()] for c in listed if c.lower() in lower]
    refs = {name for kind, name in _template_segments(template, present) if kind == "col"}
    out = []
    for pos, name in enumerate(listed):
        actual = lower.get(name.lower())
        if actual is None:
            out.append((name, "missing", pos))
        else:
            out.append((actual, "key" if actual in refs else "value", pos))
    return out


def metric_columns(df: DataFrame, template: str, listed: list[str] | None = None) -> DataFrame:
    """The key/value role of each listed column of a metric source, as a small frame."""
    rows = column_roles(df.columns, template, listed)
    schema = "column_name string, role string, position int"
    return rows_frame(df.sparkSession, rows, schema)


def to_items(
    df: DataFrame,
    template: str,
    host: Column | str | None = None,
    columns: list[str] | None = None,
    extra: list[str] | None = None,
) -> DataFrame:
    """One ``(host, key, value)`` item per source row and value column.

    ``columns`` limits the source to the listed columns (all when omitted). ``extra`` columns are
    carried through unchanged, such as a timestamp for streams.
    """
    extra = extra or []
    host_col = F.lit(None).cast("string") if host is None else (F.col(host) if isinstance(host, str) else host)
    listed = [c for c in (columns if columns is not None else df.columns) if c not in extra]
    roles = column_roles(df.columns, template, listed)
    missing = [n for n, r, _ in roles if r == "missing"]
    if missing:
        raise ValueError(f"metric source lacks columns {missing}")
    keys = [n for n, r, _ in roles if r == "key"]
    values = [n for n, r, _ in roles if r == "value"]
    types = {f.name: f.dataType for f in df.schema.fields}
    rendered = df.select(
        host_col.alias("__host"),
        *[F.col(c) for c in extra],
        *[render_value(F.col(k), types[k]).alias(f"__k{i}") for i, k in enumerate(keys)],
        *[render_value(F.col(v), types[v]).alias(f"__v{i}") for i, v in enumerate(values)],
    )
    pieces: list[Column] = []
    for kind, text in _template_segments(template, keys):
        if kind == "text":
            pieces.append(F.lit(text))
        elif kind == "col":
            pieces.append(F.col(f"__k{keys.index(text)}"))
        else:
            pieces.append(F.col("__metric"))
    if not values:
        return rendered.select(F.col("__host").alias("host"), *extra, F.lit(None).cast("string").alias("key"),
                               F.lit(None).cast("string").alias("value")).where(F.lit(False))
    ids = ["__host", *extra, *[f"__k{i}" for i in range(len(keys))]]
    long = rendered.select(
        *ids,
        F.explode(F.array(*[F.struct(F.lit(v).alias("name"), F.col(f"__v{i}").alias("val")) for i, v in enumerate(values)])).alias("__pair"),
    ).select(*ids, F.col("__pair.name").alias("__metric"), F.col("__pair.val").alias("__value"))
    key = F.concat(*pieces) if pieces else F.lit("")
    return long.select(F.col("__host").alias("host"), *extra, key.alias("key"), F.col("__value").alias("value"))


def _json_object(columns: list[str], types: dict[str, T.DataType]) -> Column:
    """A discovery object: ``{#COLUMN}`` names in alphabetical order, values as text, NULL as ''."""
    names = sorted(columns, key=lambda c: "{#" + c.upper() + "}")
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias("{#" + c.upper() + "}") for c in names]
    return F.to_json(F.struct(*fields))


def discovery_json(df: DataFrame, by: list[str], columns: list[str], order: list[str] | None = None) -> DataFrame:
    """One discovery document ``{"data":[...]}`` per group of ``by``.

    Objects follow ``order`` ascending (binary text order, NULL first), then their own JSON text,
    so the document does not depend on partitioning.
    """
    order = order or columns
    types = {f.name: f.dataType for f in df.schema.fields}
    obj = _json_object(columns, types)
    sort_key = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], obj.alias("json"))
    grouped = df.groupBy(*by).agg(F.sort_array(F.collect_list(sort_key)).alias("__objs"))
    doc = F.concat(F.lit('{"data":['), F.array_join(F.transform("__objs", lambda x: x["json"]), ","), F.lit("]}"))
    return grouped.select(*by, doc.alias("doc"))


@dataclass(frozen=True)
class Metric:
    """A metric definition: key template, a source, optional column list and discovery flag.

    ``source`` is a DataFrame, SQL text, or a callable taking the session and ``params`` as
    keyword arguments and returning a DataFrame. A callable's result with one column besides
    ``host`` is a lone scalar and is renamed ``__results``.
    """

    key: str
    source: DataFrame | str | Callable[..., DataFrame]
    columns: tuple[str, ...] | None = None
    discovery: bool = False
    host: str = "host"
    params: dict[str, Any] = field(default_factory=dict)


def evaluate_source(spark: SparkSession, metric: Metric) -> DataFrame:
    """The metric's source as a DataFrame."""
    src = metric.source
    if isinstance(src, DataFrame):
        df = src
    elif isinstance(src, str):
        df = spark.sql(src)
    else:
        accepted = inspect.signature(src).parameters
        kwargs = {k: v for k, v in metric.params.items() if k in accepted or any(
            p.kind == p.VAR_KEYWORD for p in accepted.values())}
        df = src(spark, **kwargs)
        others = [c for c in df.columns if c != metric.host]
        if len(others) == 1 and others[0] != "__results":
            df = df.withColumnRenamed(others[0], "__results")
    return df


def metric_items(spark: SparkSession, metric: Metric) -> DataFrame:
    """Items of one metric, with a NULL ``error`` column."""
    df = evaluate_source(spark, metric)
    host = metric.host if metric.host in df.columns else None
    if metric.discovery:
        cols = [c for c in (metric.columns or df.columns) if c != metric.host]
        by = [metric.host] if host else []
        docs = discovery_json(df, by, cols) if by else discovery_json(df.withColumn("__all", F.lit(1)), ["__all"], cols)
        hcol = F.col(metric.host) if host else F.lit(None).cast("string")
        items = docs.select(hcol.alias("host"), F.lit(metric.key).alias("key"), F.col("doc").alias("value"))
    else:
        cols = [c for c in (metric.columns or df.columns) if c != metric.host]
        items = to_items(df, metric.key, host=host, columns=cols)
    return items.withColumn("error", F.lit(None).cast("string"))


def merge_definitions(*sets: Iterable[Metric]) -> list[Metric]:
    """Merge definition sets in order; a key defined twice fails the whole batch."""
    seen: dict[str, Metric] = {}
    for s in sets:
        for m in s:
            if m.key in seen:
                raise ValueError(f"metric key defined twice: {m.key}")
            seen[m.key] = m
    if not seen:
        raise ValueError("no metric definitions")
    return list(seen.values())


def collect_metrics(spark: SparkSession, *definition_sets: Iterable[Metric], check: bool = True) -> DataFrame:
    """Evaluate every definition into one batch of items.

    A definition whose source fails, with whatever error its code raises, becomes one error row
    keyed by its template; the others still run. With ``check`` each definition is run once and its items are written to the
    shared folder, so one that fails on any row, or has no rows, also becomes an error row.
    """
    parts = []
    for m in merge_definitions(*definition_sets):
        try:
            items = metric_items(spark, m)
            items.schema  # resolve the plan now so analysis errors stay with this definition
            if check:
                path = run_dir(spark, "metric_items")
                items.write.parquet(path)
                items = spark.read.schema(items.schema).parquet(path)
                if items.isEmpty():
                    raise ValueError("source returned no rows")
            parts.append(items)
        except Exception as exc:  # a source may be anyone's code
            msg = str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__
            parts.append(rows_frame(spark, [(None, m.key, None, msg)], ITEM_SCHEMA))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sender_lines(items: DataFrame) -> DataFrame:
    """Items as sender input lines ``- key value``; a field with a space or quote is double-quoted."""
    line = F.concat(F.lit("- "), sender_field(F.col("key")), F.lit(" "), sender_field(F.col("value")))
    return items.select("host", line.alias("line"))


def duplicate_items(items: DataFrame) -> DataFrame:
    """Items whose (host, key) occurs more than once, for a strict check before sending.

    Items are emitted as computed, repeats included; a sender that must not see one key twice
    can refuse a batch for which this frame is not empty.
    """
    return items.groupBy("host", "key").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def definition_schedule(definitions: DataFrame, measures: Sequence[str], reload_seconds: int = 600) -> DataFrame:
    """When each published definition set is in use, if sets are reloaded every ``reload_seconds``.

    A reload takes the newest set published by then, so a set replaced before the next reload is
    never used. It fails when the set has an unknown measure or defines a key twice, in any letter
    case; the last good set then stays in use. Sets are configuration, so they are ordered in one task.
    """
    d = definitions.select("published_at", "metric_key", "measure").distinct()
    good = F.min(F.coalesce(F.col("measure").isin(*measures), F.lit(False))) & (F.count(F.lit(1)) == F.count_distinct(F.lower("metric_key")))
    just_before = F.col("published_at") - F.expr("INTERVAL 1 MICROSECOND")
    sets = d.groupBy("published_at").agg(good.alias("good")).select(
        "published_at", "good", F.lead("published_at").over(Window.orderBy("published_at")).alias("next_published"),
        F.window(just_before, f"{reload_seconds} seconds")["end"].alias("loaded_at"))
    used = sets.where("good AND (next_published IS NULL OR next_published > loaded_at)")
    used = used.select("published_at", "loaded_at", F.lead("loaded_at").over(Window.orderBy("loaded_at")).alias("replaced_at"))
    return used.join(d, "published_at").select("loaded_at", "replaced_at", "metric_key", "measure")


def with_definitions(rows: DataFrame, schedule: DataFrame) -> DataFrame:
    """Each row with every metric definition in use at its ``ts``, matched through the days of the rows."""
    def in_use(start: Column, end: Column) -> Column:
        return (F.col("loaded_at") <= end) & (F.col("replaced_at").isNull() | (F.col("replaced_at") > start))

    day = F.date_trunc("day", F.col("ts")).cast("timestamp_ntz")
    days = rows.select(day.alias("day")).distinct()
    sets = days.join(schedule, in_use(F.col("day"), F.col("day") + F.expr("INTERVAL 1 DAY")))
    return rows.withColumn("day", day).join(sets, "day").where(in_use(F.col("ts"), F.col("ts"))).drop("day", "loaded_at", "replaced_at")
