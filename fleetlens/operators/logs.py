"""Tool logs: line identity, level inference, retained blocks, run summaries and message patterns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window

from fleetlens.operators.ordering import running_max
from pyspark.sql import functions as F

LINE_KEY = ["run_id", "seq"]

# Log levels from least to most detailed.
LEVELS = ("PROGRESS", "DETAILED", "DEBUG", "VERBOSE")


def distinct_lines(logs: DataFrame) -> DataFrame:
    """One row per (run, line number); a line delivered twice counts once."""
    return logs.dropDuplicates(LINE_KEY)


def infer_level(level: Column, message: Column) -> Column:
    """A line's level: the stored one when valid, else inferred from the message.

    A stored level is trimmed and upper-cased; any other non-NULL value is ``PROGRESS``. Without
    a level, a message with text before ``command:`` (any case) is ``DEBUG``, one starting with a
    tab ``DETAILED``, anything else ``PROGRESS``.
    """
    lv = F.upper(F.trim(level))
    inferred = (
        F.when(message.isNull() | (message == ""), F.lit("PROGRESS"))
        .when(message.rlike(r"(?is)^.+command:"), F.lit("DEBUG"))
        .when(message.startswith("\t"), F.lit("DETAILED"))
        .otherwise(F.lit("PROGRESS"))
    )
    return F.when(level.isNull(), inferred).when(lv.isin(*LEVELS), lv).otherwise(F.lit("PROGRESS"))


def level_rank(level: Column) -> Column:
    expr = None
    for i, name in enumerate(LEVELS, start=1):
        expr = F.when(level == name, i) if expr is None else expr.when(level == name, i)
    return expr


def up_to(max_level: str) -> Column:
    """Whether a line's effective level is at or below a threshold level."""
    return level_rank(F.col("level")) <= LEVELS.index(max_level) + 1


def filter_logs(logs: DataFrame, max_level: str = "DETAILED") -> DataFrame:
    """Lines with their effective level, kept up to a threshold level."""
    lines = logs.withColumn("level", infer_level(F.col("level"), F.col("message")))
    return lines.where(up_to(max_level))


def log_blocks(lines: DataFrame, shown: Column | None = None) -> DataFrame:
    """Retained lines merged into one record per block, from a retain marker through the next flush.

    A retain line opens a block when none is open; every later line joins it; a flush line
    closes it, flush beating retain. After any flush no block is open, so the lines that follow
    one flush up to and including the next form a segment, and the segment's block starts at
    its first retain line. One running maximum (the last flush before each line) finds the
    segments; the block starts are a grouped minimum, with no sequential pass. A block open at
    the run's end is emitted incomplete. Of lines that are not ``shown`` only markers matter:
    they still open and close blocks, but add neither text nor count.
    """
    opener = F.col("is_retain") & ~F.col("is_flush")
    if shown is not None:
        lines = lines.where(shown | F.col("is_retain") | F.col("is_flush"))
    x = running_max(
        lines.select("run_id", "seq", "ts", "message", "is_retain", "is_flush",
                     (F.lit(True) if shown is None else shown).alias("__shown")), ["run_id"], "seq",
        {"__last_flush": F.when(F.col("is_flush"), F.col("seq"))}, inclusive=False,
    ).withColumn("__seg", F.coalesce(F.col("__last_flush"), F.lit(-1)))
    starts = x.where(opener).groupBy("run_id", "__seg").agg(F.min("seq").alias("__start"))
    members = x.join(starts, ["run_id", "__seg"]).where(F.col("seq") >= F.col("__start"))
    blocks = members.groupBy("run_id", F.col("__start").alias("start_seq")).agg(
        F.max("seq").alias("end_seq"),
        F.count_if("__shown").alias("line_count"),
        F.array_sort(F.collect_list(F.when(F.col("__shown"), F.struct("seq", F.coalesce("message", F.lit("")).alias("m"))))).alias("__ms"),
        F.max_by(F.struct("is_flush", "ts"), "seq").alias("__last"),
    )
    complete = F.col("__last.is_flush")
    return blocks.select(
        "run_id", "start_seq", "end_seq", "line_count",
        F.array_join(F.transform("__ms", lambda m: m["m"]), "\n").alias("text"),
        F.when(complete, F.col("__last.ts")).alias("flush_ts"),
        complete.alias("complete"),
    )


def run_summary(lines: DataFrame) -> DataFrame:
    """Per run: tool and target of its first line, line count, time span, errors and late lines.

    A line is late when some earlier line of the run has a later timestamp, found with a running
    maximum of ``ts`` over the preceding lines.
    """
    x = running_max(lines, ["run_id"], "seq", {"__before": F.col("ts")}, inclusive=False)
    x = x.withColumn("__late", F.coalesce(F.col("ts") < F.col("__before"), F.lit(False)))
    return x.groupBy("run_id").agg(
        F.min_by(F.struct("tool", "server_id"), "seq").alias("__first"),
        F.count(F.lit(1)).alias("lines"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(F.col("severity") >= 11).alias("errors"),
        F.count_if("__late").alias("late_lines"),
    ).select("run_id", "__first.tool", "__first.server_id", "lines", "first_ts", "last_ts", "errors", "late_lines")


def message_pattern(message: Column) -> Column:
    """A message with every run of digits replaced by ``#``."""
    return F.regexp_replace(message, r"[0-9]+", "#")


# Change groups of a release-notes section heading.
CHANGE_GROUPS = ("Added", "Changed", "Deprecated", "Removed", "Fixed", "Security")

RELEASE_RE = r"## \[?([0-9]+\.[0-9]+\.[0-9]+)\]? - ([0-9]{4}-[0-9]{2}-[0-9]{2})"
GROUP_RE = r"^### (" + "|".join(CHANGE_GROUPS) + ")"
LINK_RE = r"^\[[^\]]*\]:"
COMPONENT_RE = r"^- \(([^)]*)\)"


def release_headings(lines: DataFrame, text: str = "message") -> DataFrame:
    """Release heading lines with their version and date, NULL when the date is not a real one."""
    t = F.coalesce(F.col(text), F.lit(""))
    return lines.where(t.rlike(RELEASE_RE)).select(
        "run_id", "seq",
        F.regexp_extract(t, RELEASE_RE, 1).alias("version"),
        F.try_to_date(F.regexp_extract(t, RELEASE_RE, 2), "yyyy-MM-dd").alias("release_date"),
    )


def changelog_entries(lines: DataFrame, text: str = "message") -> DataFrame:
    """Entry lines labelled with the release above them, the change group and the component.

    One running frame over each document carries both the last release heading and the last
    group heading; a group heading counts only when it comes after that release heading.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    is_rel = t.rlike(RELEASE_RE)
    is_grp = t.rlike(GROUP_RE)
    base = lines.select(
        "run_id", "seq", F.col(text).alias("message"), is_rel.alias("__is_rel"), is_grp.alias("__is_grp"),
        F.when(is_rel, F.regexp_extract(t, RELEASE_RE, 1)).alias("__v"),
        F.when(is_grp, F.regexp_extract(t, GROUP_RE, 1)).alias("__g"),
        (t.rlike(r"^\s*$") | t.rlike(LINK_RE)).alias("__skip"),
    )
    x = running_max(base, ["run_id"], "seq", {
        "__rel": F.when(F.col("__is_rel"), F.struct(F.col("seq").alias("s"), F.col("__v").alias("v"))),
        "__grp": F.when(F.col("__is_grp"), F.struct(F.col("seq").alias("s"), F.col("__g").alias("g"))),
    }, inclusive=True)
    entries = x.where(F.col("__rel").isNotNull() & ~F.col("__is_rel") & ~F.col("__is_grp") & ~F.col("__skip"))
    comp = F.regexp_extract(F.coalesce(F.col("message"), F.lit("")), COMPONENT_RE, 1)
    return entries.select(
        "run_id", "seq", F.col("__rel.v").alias("version"),
        F.when(F.col("__grp.s") > F.col("__rel.s"), F.col("__grp.g")).alias("change_group"),
        F.when(F.coalesce(F.col("message"), F.lit("")).rlike(COMPONENT_RE), comp).alias("component"),
        "message",
    )


def top_patterns(lines: DataFrame, k: int = 20, by: str = "tool") -> DataFrame:
    """The ``k`` most frequent message patterns per group, with exact counts and ranks.

    Counts are a partially aggregated group-by; the top-k filter lets Spark keep only ``k`` rows
    per group in each task before the final ranking.
    """
    counts = lines.groupBy(by, message_pattern(F.col("message")).alias("pattern")).agg(
        F.count(F.lit(1)).alias("approx_count")
    )
    w = Window.partitionBy(by).orderBy(F.col("approx_count").desc(), F.col("pattern"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def valid_label(level: Column) -> Column:
    """A stored level trimmed and upper-cased when it is a known level, else NULL."""
    lv = F.upper(F.trim(level))
    return F.when(lv.isin(*LEVELS), lv)


def train_level_model(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Majority level per (tool, message pattern) and, as a fallback, per pattern alone.

    The model is two small lookup tables learned with grouped counts; ties go to the level that
    sorts last, so training is deterministic.
    """
    x = train.select("tool", message_pattern(F.coalesce(F.col("message"), F.lit(""))).alias("pattern"), "label")
    by_tool = x.groupBy("tool", "pattern", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("tool", "pattern").agg(
        F.max_by("label", F.struct("n", "label")).alias("tool_label")
    )
    by_pattern = x.groupBy("pattern", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("pattern").agg(
        F.max_by("label", F.struct("n", "label")).alias("pattern_label")
    )
    return by_tool, by_pattern


def predict_levels(lines: DataFrame, model: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Predicted level of each line: the (tool, pattern) majority, else the pattern's, else the rule."""
    by_tool, by_pattern = model
    x = lines.withColumn("pattern", message_pattern(F.coalesce(F.col("message"), F.lit(""))))
    x = x.join(by_tool, ["tool", "pattern"], "left").join(by_pattern, ["pattern"], "left")
    rule = infer_level(F.lit(None).cast("string"), F.col("message"))
    return x.withColumn("predicted_level", F.coalesce("tool_label", "pattern_label", rule)).withColumn("rule_level", rule)


def learn_levels(lines: DataFrame, held_out: Column) -> tuple[DataFrame, DataFrame]:
    """Train on labelled lines outside ``held_out``; predict unlabelled and held-out lines.

    Returns the predictions and a one-row evaluation with the model's and the rule's accuracy
    on the held-out labelled lines.
    """
    x = lines.withColumn("label", valid_label(F.col("level"))).withColumn("held_out", held_out & F.col("label").isNotNull())
    train = x.where(F.col("label").isNotNull() & ~F.col("held_out"))
    model = train_level_model(train)
    targets = x.where(F.col("level").isNull() | F.col("held_out"))
    pred = predict_levels(targets, model)
    ev = pred.where("held_out").agg(
        F.count(F.lit(1)).alias("held_out_lines"),
        F.avg((F.col("predicted_level") == F.col("label")).cast("double")).alias("model_accuracy"),
        F.avg((F.col("rule_level") == F.col("label")).cast("double")).alias("rule_accuracy"),
    )
    return pred.select("run_id", "seq", "predicted_level", "held_out"), ev


def error_incidents(errors: DataFrame, minutes: int = 10) -> DataFrame:
    """Bursts of one error on one server: errors that follow each other within ``minutes`` are one incident.

    ``errors`` has ``server_id``, ``error_number``, ``ts`` and ``run_id``, one row per error. Errors of
    one run within one minute are counted together first, which never splits an incident, so a server
    with very many errors sends few rows to the task that joins its bursts.
    """
    if minutes < 1:
        raise ValueError("an incident needs a gap of at least a minute")
    key = ["server_id", "error_number"]
    x = errors.groupBy(*key, "run_id", F.date_trunc("minute", F.col("ts")).alias("minute")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(*key).orderBy("first", "last", "run_id")
    reached = F.max("last").over(before.rowsBetween(Window.unboundedPreceding, -1))
    opens = reached.isNull() | (F.col("first") > reached + F.make_dt_interval(mins=F.lit(minutes)))
    x = x.withColumn("opens", opens.cast("int")).withColumn("incident", F.sum("opens").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    per_run = x.groupBy(*key, "incident", "run_id").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))
    return per_run.groupBy(*key, "incident").agg(
        F.min("first").alias("started"), F.max("last").alias("ended"), F.sum("n").alias("errors"), F.count(F.lit(1)).alias("runs")).drop("incident")
