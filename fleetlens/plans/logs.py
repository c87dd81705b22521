"""Log jobs over tool runs: levels, retained blocks, run summaries, release notes and patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import logs as LG
from fleetlens.sources.tables import Tables


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return LG.distinct_lines(Tables(spark, root).op_logs)


def log_level_filter(spark: SparkSession, root: str) -> DataFrame:
    """Every line's level, inferred where missing, kept up to DETAILED."""
    # copies of a line are equal, so its long message need not be shuffled to find them
    return LG.distinct_lines(LG.filter_logs(Tables(spark, root).op_logs, "DETAILED").select("run_id", "seq", "level"))


_LEVEL_EXPR = """CASE WHEN level IS NULL THEN
         CASE WHEN message IS NULL OR message = '' THEN 'PROGRESS'
              WHEN regexp_matches(message, '(?is)^.+command:') THEN 'DEBUG'
              WHEN starts_with(message, chr(9)) THEN 'DETAILED' ELSE 'PROGRESS' END
       WHEN upper(trim(level)) IN ('PROGRESS', 'DETAILED', 'DEBUG', 'VERBOSE') THEN upper(trim(level))
       ELSE 'PROGRESS' END"""

LOG_LEVEL_FILTER_SQL = """
WITH l AS (SELECT DISTINCT ON (run_id, seq) * FROM op_logs),
x AS (SELECT run_id, seq, """ + _LEVEL_EXPR + """ AS level FROM l)
SELECT * FROM x WHERE level IN ('PROGRESS', 'DETAILED')
"""


def log_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Retained lines merged into blocks, from a retain marker through the next flush."""
    return LG.log_blocks(_lines(spark, root))


LOG_BLOCKS_SQL = """
WITH RECURSIVE l AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY seq) AS rn
  FROM (SELECT DISTINCT ON (run_id, seq) * FROM op_logs)),
st(run_id, rn, seq, start_seq, open_after) AS (
  SELECT run_id, rn, seq, CASE WHEN is_retain AND NOT is_flush THEN seq END, is_retain AND NOT is_flush FROM l WHERE rn = 1
  UNION ALL
  SELECT l.run_id, l.rn, l.seq,
         CASE WHEN st.open_after THEN st.start_seq WHEN l.is_retain AND NOT l.is_flush THEN l.seq END,
         CASE WHEN st.open_after THEN NOT l.is_flush ELSE l.is_retain AND NOT l.is_flush END
  FROM st JOIN l ON l.run_id = st.run_id AND l.rn = st.rn + 1),
m AS (SELECT l.*, st.start_seq FROM st JOIN l ON l.run_id = st.run_id AND l.rn = st.rn WHERE st.start_seq IS NOT NULL)
SELECT run_id, start_seq, max(seq) AS end_seq, count(*) AS line_count,
       string_agg(coalesce(message, ''), chr(10) ORDER BY seq) AS text,
       CASE WHEN arg_max(is_flush, seq) THEN arg_max(ts, seq) END AS flush_ts,
       arg_max(is_flush, seq) AS complete
FROM m GROUP BY run_id, start_seq
"""


def log_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per tool run: first line's tool and target, lines, time span, errors and late lines."""
    return LG.run_summary(_lines(spark, root))


LOG_RUN_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT ON (run_id, seq) * FROM op_logs),
x AS (SELECT *, coalesce(ts < max(ts) OVER (PARTITION BY run_id ORDER BY seq
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS late FROM l)
SELECT run_id, arg_min(tool, seq) AS tool, arg_min_null(server_id, seq) AS server_id, count(*) AS lines,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) FILTER (WHERE severity >= 11) AS errors,
       count(*) FILTER (WHERE late) AS late_lines
FROM x GROUP BY run_id
"""


def _deploy_lines(spark: SparkSession, root: str) -> DataFrame:
    # copies of a line are identical, so the tool filter can run first and reach the scan
    return LG.distinct_lines(Tables(spark, root).op_logs.where(F.col("tool") == "deploy"))


def changelog_entries(spark: SparkSession, root: str) -> DataFrame:
    """Release-note entries echoed by deploy runs, with version, change group and component."""
    return LG.changelog_entries(_deploy_lines(spark, root))


CHANGELOG_ENTRIES_SQL = """
WITH l AS (SELECT DISTINCT ON (run_id, seq) run_id, seq, message, coalesce(message, '') AS t
           FROM op_logs WHERE tool = 'deploy'),
k AS (SELECT *, regexp_matches(t, '## \\[?([0-9]+[.][0-9]+[.][0-9]+)\\]? - ([0-9]{4}-[0-9]{2}-[0-9]{2})') AS is_rel,
             regexp_matches(t, '^### (Added|Changed|Deprecated|Removed|Fixed|Security)') AS is_grp FROM l),
r AS (SELECT *,
        max(CASE WHEN is_rel THEN seq END) OVER (PARTITION BY run_id ORDER BY seq) AS rel_seq,
        max(CASE WHEN is_grp THEN seq END) OVER (PARTITION BY run_id ORDER BY seq) AS grp_seq FROM k)
SELECT e.run_id, e.seq,
       regexp_extract(h.t, '## \\[?([0-9]+[.][0-9]+[.][0-9]+)\\]? - ', 1) AS version,
       CASE WHEN e.grp_seq > e.rel_seq THEN regexp_extract(g.t, '^### (\\w+)', 1) END AS change_group,
       CASE WHEN regexp_matches(e.t, '^- \\(([^)]*)\\)') THEN regexp_extract(e.t, '^- \\(([^)]*)\\)', 1) END AS component,
       e.message
FROM r e JOIN l h ON h.run_id = e.run_id AND h.seq = e.rel_seq
LEFT JOIN l g ON g.run_id = e.run_id AND g.seq = e.grp_seq
WHERE NOT e.is_rel AND NOT e.is_grp AND NOT regexp_matches(e.t, '^\\s*$') AND NOT regexp_matches(e.t, '^\\[[^\\]]*\\]:')
"""


def changelog_versions(spark: SparkSession, root: str) -> DataFrame:
    """Release versions and dates found in the release notes echoed by deploy runs."""
    return LG.release_headings(_deploy_lines(spark, root))


CHANGELOG_VERSIONS_SQL = """
WITH l AS (SELECT DISTINCT ON (run_id, seq) run_id, seq, coalesce(message, '') AS t FROM op_logs WHERE tool = 'deploy')
SELECT run_id, seq, regexp_extract(t, '## \\[?([0-9]+[.][0-9]+[.][0-9]+)\\]? - ([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS version,
       TRY_CAST(regexp_extract(t, '## \\[?([0-9]+[.][0-9]+[.][0-9]+)\\]? - ([0-9]{4}-[0-9]{2}-[0-9]{2})', 2) AS DATE)
         AS release_date
FROM l WHERE regexp_matches(t, '## \\[?([0-9]+[.][0-9]+[.][0-9]+)\\]? - ([0-9]{4}-[0-9]{2}-[0-9]{2})')
"""


def message_top_approx(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most frequent message patterns per tool (digits masked), counted exactly."""
    return LG.top_patterns(_lines(spark, root), 20).select("tool", "pattern", "approx_count", "rank")


MESSAGE_TOP_APPROX_SQL = """
WITH l AS (SELECT DISTINCT ON (run_id, seq) * FROM op_logs),
c AS (SELECT tool, regexp_replace(message, '[0-9]+', '#', 'g') AS pattern, count(*) AS approx_count FROM l GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY tool ORDER BY approx_count DESC, pattern) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 20
"""


def log_level_learned(spark: SparkSession, root: str) -> DataFrame:
    """Levels learned from labelled lines, predicted for unlabelled and held-out lines."""
    pred, _ = LG.learn_levels(_lines(spark, root), F.col("seq") % 5 == 0)
    return pred


def log_level_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy of the learned levels next to the accuracy of the inference rule."""
    _, ev = LG.learn_levels(_lines(spark, root), F.col("seq") % 5 == 0)
    return ev


def error_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Each server's error messages joined into incidents, one per burst of the same error."""
    lines = Tables(spark, root).op_logs.where((F.col("severity") >= 11) & F.col("server_id").isNotNull() & F.col("message").rlike("^Msg [0-9]"))
    number = F.regexp_extract("message", "^Msg ([0-9]+)", 1)
    return LG.error_incidents(LG.distinct_lines(lines).select("server_id", number.alias("error_number"), "ts", "run_id"))


ERROR_INCIDENTS_SQL = """
WITH e AS (SELECT DISTINCT ON (run_id, seq) server_id, regexp_extract(message, '^Msg ([0-9]+)', 1) AS error_number, ts, run_id
           FROM op_logs WHERE severity >= 11 AND server_id IS NOT NULL AND regexp_matches(message, '^Msg [0-9]')),
g AS (SELECT *, CASE WHEN ts <= lag(ts) OVER w + INTERVAL 10 MINUTES THEN 0 ELSE 1 END AS opens FROM e
      WINDOW w AS (PARTITION BY server_id, error_number ORDER BY ts)),
i AS (SELECT *, sum(opens) OVER (PARTITION BY server_id, error_number ORDER BY ts) AS incident FROM g)
SELECT server_id, error_number, min(ts) AS started, max(ts) AS ended, count(*) AS errors, count(DISTINCT run_id) AS runs
FROM i GROUP BY server_id, error_number, incident
"""
