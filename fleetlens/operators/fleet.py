"""Fleet queries: one query over many targets, per-target outcomes, policy checks and messages."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import wildcard_match
from fleetlens.sources.literals import rows_frame


def fanout(targets: DataFrame, data: DataFrame, query: Callable[[DataFrame], DataFrame],
           key: str = "server_id", target: str = "target") -> DataFrame:
    """Run a per-target query on every target and tag each row with its origin.

    All targets share one table, so the fleet is one scan restricted to the targets by a semi
    join, not a union of one plan per target. ``query`` must keep ``key`` in its grouping, which
    makes the result equal to running it on each target alone and stacking the results.
    """
    rows = data.join(targets.select(key), key, "left_semi")
    out = query(rows)
    return out.withColumnRenamed(key, target)


def fanout_status(targets: DataFrame, results: DataFrame, skip_reason: Column | None = None,
                  key: str = "server_id", target: str = "target", errors: DataFrame | None = None) -> DataFrame:
    """Each target's outcome: ``skipped`` with a reason, ``failed`` with an error, ``empty`` without rows, else ``ok``.

    ``results`` is the fan-out result keyed by ``target``; its rows are counted per target, and a
    target's outcome never depends on another's. ``errors`` has ``target`` and ``error`` of those that failed.
    """
    counts = results.groupBy(F.col(target).alias("__t")).agg(F.count(F.lit(1)).alias("__n"))
    t = targets.select(F.col(key).alias(target), (skip_reason if skip_reason is not None else F.lit(None).cast("string")).alias("__skip"))
    j = t.join(counts, t[target] == counts["__t"], "left")
    if errors is None:
        j = j.withColumn("__error", F.lit(None).cast("string"))
    else:
        j = j.join(errors.select(F.col(target).alias("__f"), F.col("error").alias("__error")), F.col(target) == F.col("__f"), "left")
    n = F.coalesce(F.col("__n"), F.lit(0))
    status = F.when(F.col("__skip").isNotNull(), "skipped").when(F.col("__error").isNotNull(), "failed").when(n == 0, "empty").otherwise("ok")
    return j.select(
        target, status.alias("status"),
        F.when(F.col("__skip").isNotNull(), F.lit(0)).otherwise(n).cast("bigint").alias("rows"),
        F.coalesce("__skip", "__error").alias("error"),
    )


def isolated_results(targets: DataFrame, rows: DataFrame, value: Column, integer: str = r"^ *[+-]?[0-9]{1,9} *\z",
                     key: str = "server_id") -> DataFrame:
    """Count and greatest integer of each target's values; a value that is no integer fails its target.

    A failing conversion is found by its text, so it never raises, and becomes the ``error`` of its
    own target while all others keep their results. ``status`` is ``failed``, ``empty`` or ``ok``.
    """
    bad = ~value.rlike(integer)
    found = rows.where(value.isNotNull()).groupBy(F.col(key).alias("__k")).agg(
        F.count(F.lit(1)).alias("__n"), F.max(F.when(~bad, F.trim(value).try_cast("int"))).alias("__top"),
        F.min(F.when(bad, value)).alias("__bad"),
    )
    x = targets.select(F.col(key).alias("target")).join(found, F.col("target") == F.col("__k"), "left")
    failed = F.col("__bad").isNotNull()
    return x.select(
        "target", F.when(failed, "failed").when(F.col("__n").isNull(), "empty").otherwise("ok").alias("status"),
        F.when(~failed, F.coalesce("__n", F.lit(0))).cast("bigint").alias("value_count"),
        F.when(~failed, F.col("__top")).alias("top_tier"),
        F.when(failed, F.concat(F.lit("not an integer: "), F.col("__bad"))).alias("error"),
    )


def check_policies(df: DataFrame, policies: Mapping[str, Column], targets: DataFrame, pattern: str = "*",
                   key: str = "server_id") -> DataFrame:
    """``(policy, target, result, details)`` for every selected policy and target.

    A policy is a condition every row of a target must meet. All policies are counted in one
    grouped pass (one ``count_if`` each), then turned into rows; a target without rows passes.
    """
    names = [p for p in policies if wildcard_match(p, pattern)]
    if not names:
        return rows_frame(targets.sparkSession, [], "policy string, target bigint, result boolean, details string")
    agg = df.groupBy(F.col(key).alias("__k")).agg(
        *[F.count_if(~F.coalesce(policies[p], F.lit(False))).alias(f"__p{i}") for i, p in enumerate(names)]
    )
    t = targets.select(F.col(key).alias("target"))
    j = t.join(agg, t["target"] == agg["__k"], "left")
    pairs = F.explode(F.array(*[
        F.struct(F.lit(p).alias("policy"), F.coalesce(F.col(f"__p{i}"), F.lit(0)).alias("v")) for i, p in enumerate(names)
    ]))
    return j.select("target", pairs.alias("__x")).select(
        F.col("__x.policy").alias("policy"), "target", (F.col("__x.v") == 0).alias("result"),
        F.concat(F.lit("violations: "), F.col("__x.v").cast("string")).alias("details"),
    )


@dataclass(frozen=True)
class ServerPolicy:
    """A named condition on a server, given by the rows (with ``server_id``) of the servers that break it."""

    name: str
    category: str
    enabled: bool
    broken_by: DataFrame


def policy_compliance(policies: Sequence[ServerPolicy], choose: Callable[[ServerPolicy], bool], servers: DataFrame) -> DataFrame:
    """Per chosen policy and server group: the servers directly in the group and how many of them break it.

    ``choose`` picks policies by their attributes. Each server that breaks a policy is counted once.
    """
    schema = "policy string, server_group_id int, servers bigint, failing bigint"
    chosen = [p for p in policies if choose(p)]
    if not chosen:
        return rows_frame(servers.sparkSession, [], schema)
    members = servers.select("server_id", "server_group_id").distinct()
    broken = reduce(DataFrame.unionByName, [p.broken_by.select("server_id", F.lit(p.name).alias("policy")) for p in chosen])
    failing = broken.distinct().join(members, "server_id").groupBy("policy", "server_group_id").agg(F.count(F.lit(1)).alias("failing"))
    groups = members.groupBy("server_group_id").agg(F.count(F.lit(1)).alias("servers"))
    groups = groups.withColumn("policy", F.explode(F.array(*[F.lit(p.name) for p in chosen])))
    out = groups.join(failing, ["policy", "server_group_id"], "left").na.fill(0, ["failing"])
    return out.select("policy", "server_group_id", "servers", "failing")


def summarize_errors(messages: DataFrame, target: str = "server_id", order: tuple[str, ...] = ("run_id", "seq"),
                     error_severity: int = 11) -> DataFrame:
    """Per target: messages, errors (severity at or above 11) and the error texts joined in order.

    Counts are partial aggregates; only error texts are gathered, as structs sorted by
    ``order`` inside the aggregate, so arrival order never matters.
    """
    is_err = F.col("severity") >= error_severity
    g = messages.groupBy(F.col(target).alias("target")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(is_err).alias("errors"),
        F.array_sort(F.collect_list(F.when(is_err, F.struct(*[F.col(c) for c in order], F.col("message"))))).alias("__e"),
    )
    text = F.when(F.size("__e") > 0, F.array_join(F.transform("__e", lambda x: F.coalesce(x["message"], F.lit(""))), "\n"))
    return g.select("target", "messages", "errors", text.alias("error_text"))


ACK_SCHEMA = "array<struct<response:string,info:string>>"


def parse_acks(lines: DataFrame, text: str = "message") -> DataFrame:
    """Sender answers parsed into outcome and counters.

    A line is parsed when it holds ``answer``, one character other than ``[`` and a JSON array
    whose first object has a text ``response``; otherwise it is malformed. Counters come from the
    ``info`` text; an absent or non-integer counter is 0.
    """
    raw = F.regexp_extract(F.col(text), r"(?s)answer[^\[](\[.*)$", 1)
    arr = F.from_json(F.when(raw != "", raw), ACK_SCHEMA)
    first = F.try_element_at(arr, F.lit(1))
    resp = first["response"]
    kinds = F.from_json(F.when(raw != "", raw), "array<struct<response:variant>>")
    resp_is_text = F.schema_of_variant(F.try_element_at(kinds, F.lit(1))["response"]) == "STRING"
    parsed = resp.isNotNull() & resp_is_text
    info = first["info"]

    def counter(name: str) -> Column:
        v = F.regexp_extract(info, name + r":\s*([^;]*)", 1)
        return F.when(parsed, F.coalesce(F.trim(v).try_cast("bigint"), F.lit(0))).otherwise(F.lit(0))

    outcome = F.when(~F.coalesce(parsed, F.lit(False)), "malformed").when(resp == "success", "success").otherwise("failure")
    return lines.select(
        "*", outcome.alias("outcome"), counter("processed").alias("processed"),
        counter("failed").alias("failed"), counter("total").alias("total"),
    )


def summarize_acks(parsed: DataFrame, host: str = "server_id") -> DataFrame:
    """Per host: success, failure and malformed line counts and summed counters."""
    return parsed.groupBy(host).agg(
        F.count_if(F.col("outcome") == "success").alias("success_lines"),
        F.count_if(F.col("outcome") == "failure").alias("failure_lines"),
        F.count_if(F.col("outcome") == "malformed").alias("malformed_lines"),
        F.sum("processed").cast("bigint").alias("processed"),
        F.sum("failed").cast("bigint").alias("failed"),
        F.sum("total").cast("bigint").alias("total"),
    )
