"""Operators on small rows built here, including odd rows (NULLs, empty text, repeats, cycles)."""

import datetime
import decimal
import random

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.text import wildcard_match
from fleetlens.functions.versions import skip_reason, version_number, version_parts
from fleetlens.operators import access as A
from fleetlens.operators import capacity as C
from fleetlens.operators import fleet as FL
from fleetlens.operators import inventory as I
from fleetlens.operators import logs as LG
from fleetlens.operators import metrics as M
from fleetlens.operators import placement as P
from fleetlens.operators import sessions as S
from fleetlens.operators.ordering import sum_before
from fleetlens.plans.capacity import write_shrink_commands
from fleetlens.sources.tables import SCHEMAS


def test_template_items_from_rows(spark):
    df = spark.createDataFrame(
        [("master", 0, False), ("model", 0, False), ("tempdb", 0, False), ("msdb", 0, False), ("Sales", 1, True)],
        "name string, state int, is_read_only boolean",
    )
    items = M.to_items(df, "mssql.database[?name,?]").collect()
    keys = sorted(r.key for r in items)
    assert len(keys) == 10 and "mssql.database[master,state]" in keys
    vals = {r.key: r.value for r in items}
    assert vals["mssql.database[Sales,is_read_only]"] == "True"
    assert vals["mssql.database[master,state]"] == "0"


def test_bare_placeholder_takes_value_column_name(spark):
    df = spark.createDataFrame([(8, 8)], "cpu_count int, scheduler_count int")
    keys = sorted(r.key for r in M.to_items(df, "mssql.cpu[?]").collect())
    assert keys == ["mssql.cpu[cpu_count]", "mssql.cpu[scheduler_count]"]


def test_zero_rule_for_null_empty_zero_false(spark):
    df = spark.createDataFrame([(None, "", 0, False)], "a string, b string, c bigint, d boolean")
    assert {r.value for r in M.to_items(df, "k[?]").collect()} == {"0"}


def test_placeholder_is_case_insensitive_longest_first_single_pass(spark):
    df = spark.createDataFrame([("x?name", "n2", 5)], "name string, name2 string, v int")
    keys = [r.key for r in M.to_items(df, "k[?NAME2,?name,?]").collect()]
    assert keys == ["k[n2,x?name,v]"]


def test_column_roles_and_missing(spark):
    roles = M.column_roles(["database_name", "size_pages"], "f[?Database_Name,?]", ["database_name", "size_pages", "nope"])
    assert roles == [("database_name", "key", 0), ("size_pages", "value", 1), ("nope", "missing", 2)]


def test_discovery_document(spark):
    df = spark.createDataFrame([("tempdb",), ("master",), ("msdb",), ("model",), (None,)], "name string")
    doc = M.discovery_json(df.withColumn("h", F.lit(1)), ["h"], ["name"]).first().doc
    assert doc == '{"data":[{"{#NAME}":""},{"{#NAME}":"master"},{"{#NAME}":"model"},{"{#NAME}":"msdb"},{"{#NAME}":"tempdb"}]}'


def test_discovery_escapes_json(spark):
    df = spark.createDataFrame([(1, 'a"b\\c')], "h int, name string")
    assert M.discovery_json(df, ["h"], ["name"]).first().doc == '{"data":[{"{#NAME}":"a\\"b\\\\c"}]}'


def test_collect_isolates_failing_definition_and_rejects_duplicates(spark):
    good = spark.createDataFrame([("h1", 3)], "host string, n int")
    defs = [M.Metric("a[?]", good), M.Metric("b[?]", lambda s: good.select("host", "missing_col"))]
    rows = M.collect_metrics(spark, defs, check=False).collect()
    assert any(r.key == "a[n]" and r.value == "3" and r.error is None for r in rows)
    bad = [r for r in rows if r.key == "b[?]"]
    assert len(bad) == 1 and bad[0].host is None and bad[0].error
    with pytest.raises(ValueError):
        M.merge_definitions([M.Metric("a[?]", good)], [M.Metric("a[?]", good)])


def test_custom_source_scalar_becomes_results(spark):
    m = M.Metric("x.count", lambda s, k: s.createDataFrame([("h", k)], "host string, n int"), params={"k": 7})
    rows = M.metric_items(spark, m).collect()
    assert [(r.host, r.key, r.value) for r in rows] == [("h", "x.count", "7")]


def test_version_number_and_bounds(spark):
    df = spark.createDataFrame([("10.20.1111",), ("10.50.6000",), (" 13 ",), ("unknown",), (None,), ("1.2.3.4.5",)], "v string")
    p = version_parts(F.col("v"))
    out = df.select(version_number(p).alias("n"), skip_reason(p, None, "10").alias("r10"),
                    skip_reason(p, "10.50", "10.50.9999").alias("r")).collect()
    assert out[0].n == decimal.Decimal("10.20111100")
    assert out[1].r10 == "above maximum" and out[1].r is None
    assert out[2].n == decimal.Decimal("13") and out[2].r == "above maximum"
    assert [o.r for o in out[3:]] == ["unknown version"] * 3


def test_wildcards():
    assert wildcard_match("D:\\mnt\\data\\", "*\\mnt\\*")
    assert wildcard_match("d:\\x", "D:\\*")
    assert not wildcard_match("E:\\x", "[a-d]:\\*")
    assert wildcard_match("file.FORCOPY.BAK", "*.forcopy.bak")


def test_group_paths_and_counts(spark):
    groups = spark.createDataFrame([(1, "root", None), (2, "prod", 1), (3, "eu", 2), (9, "orphan", 77)],
                                   "server_group_id int, name string, parent_id int")
    servers = spark.createDataFrame([(1, "s1", 3, "13"), (2, "s2", 1, "13"), (3, "s3", 5, "13"), (4, "s4", 9, "13")],
                                    "server_id bigint, name string, server_group_id int, product_version string")
    paths = {r.server_id: (r.path, r.depth) for r in I.hierarchy_paths(servers, groups).collect()}
    assert paths == {1: ("prod/eu/s1", 2), 2: ("s2", 0), 4: ("orphan/s4", 1)}
    counts = {r.server_group_id: (r.direct_servers, r.subtree_servers) for r in I.group_server_counts(servers, groups).collect()}
    assert counts == {1: (1, 2), 2: (0, 1), 3: (1, 1), 9: (1, 1)}


def test_group_cycle_is_an_error(spark):
    groups = spark.createDataFrame([(1, "a", 2), (2, "b", 1), (3, "c", 1), (4, "d", None)], "server_group_id int, name string, parent_id int")
    servers = spark.createDataFrame([(1, "s", 3, "13")], "server_id bigint, name string, server_group_id int, product_version string")
    for job in (lambda: I.group_paths(groups), lambda: I.group_server_counts(servers, groups)):
        with pytest.raises(ValueError, match="cycle through group [12]"):
            job()


def test_pivot_keeps_servers_without_properties_and_takes_greatest(spark):
    servers = spark.createDataFrame([(1,), (2,)], "server_id bigint")
    vals = spark.createDataFrame([(1, "Tier ", " 2"), (1, "tier", "1"), (1, "tier", ""), (3, "tier", "9")],
                                 "server_id bigint, prop_name string, prop_value string")
    rows = {r.server_id: r.tier for r in I.pivot_properties(servers, vals, ["tier", "edition"]).collect()}
    assert rows == {1: "2", 2: None}


def test_shrink_rank_example(spark):
    files = spark.createDataFrame(
        [(1, "a", 1, "ROWS", 0, 10, 5), (1, "a", 2, "LOG", 1, 10, 1), (1, "b", 2, "LOG", 1, 10, 8)],
        "server_id bigint, database_name string, file_id int, type_desc string, type_code int, size_pages bigint, used_pages bigint",
    ).withColumn("logical_name", F.lit("x"))
    ranks = {(r.database_name, r.file_id): r.rank for r in C.rank_files(files, min_free_pages=None).collect()}
    assert ranks == {("a", 1): 3, ("a", 2): 2, ("b", 2): 1}


def test_reclaim_goes_to_nested_mount_only(spark):
    files = spark.createDataFrame([(1, "u", 1, "u", "D:\\mnt\\a.mdf", 0, "ROWS", 128, 1)],
                                  "server_id bigint, database_name string, file_id int, logical_name string, physical_name string, "
                                  "type_code int, type_desc string, size_pages bigint, used_pages bigint")
    vols = spark.createDataFrame([(1, "D:\\", 3, 10), (1, "d:\\MNT", 3, 5)], "server_id bigint, name string, drive_type int, free_bytes bigint")
    out = {r.volume_name: (r.reclaim_bytes, r.effective_free_bytes) for r in C.effective_free(files, vols).collect()}
    assert out == {"D:\\": (0, 10), "d:\\MNT\\": (1048576, 1048581)}


def _greedy(files, vols):
    """Brute-force biggest-first placement, written independently of the operator."""
    free = dict(vols)
    out = {}
    for key, size, kind in sorted(files, key=lambda f: (-f[1], f[0])):
        fits = [(-free[n], n) for n, t in ((n, tags[n]) for n in free) if free[n] >= size
                and (not t or ("D" in t and kind == 0) or ("L" in t and kind == 1))]
        if fits:
            _, n = min(fits)
            free[n] -= size
            out[key] = (n, free[n])
        else:
            out[key] = (None, None)
    return out


tags = {}


def test_biggest_first_example_and_brute_force(spark):
    files = spark.createDataFrame([(1, "db", 1, 0, 60), (1, "db", 2, 0, 50), (1, "db", 3, 0, 30)],
                                  "server_id bigint, database_name string, file_id int, type_code int, size_bytes bigint")
    vols = spark.createDataFrame([(1, "A", 100, []), (1, "B", 80, [])], "server_id bigint, name string, free_bytes bigint, tags array<string>")
    got = {r.file_id: (r.volume_name, r.free_after) for r in P.place_biggest_first(files, vols).collect()}
    assert got == {1: ("A", 40), 2: ("B", 30), 3: ("A", 10)}

    rng = random.Random(5)
    frows, vrows = [], []
    for server in range(1, 6):
        for i in range(rng.randint(0, 12)):
            frows.append((server, f"d{i % 3}", i, rng.choice([0, 0, 1, 2]), rng.randint(1, 60)))
        for v in range(rng.randint(0, 3)):
            vrows.append((server, f"V{v}", rng.randint(0, 150), rng.choice([[], ["D"], ["L"], ["D", "L"]])))
    fdf = spark.createDataFrame(frows, "server_id bigint, database_name string, file_id int, type_code int, size_bytes bigint")
    vdf = spark.createDataFrame(vrows, "server_id bigint, name string, free_bytes bigint, tags array<string>")
    got = {(r.server_id, r.database_name, r.file_id): (r.volume_name, r.free_after) for r in P.place_biggest_first(fdf, vdf).collect()}
    for server in range(1, 6):
        tags.clear()
        tags.update({n: set(t) for s, n, _, t in vrows if s == server})
        want = _greedy([((d, i), sz, k) for s, d, i, k, sz in frows if s == server],
                       [(n, fb) for s, n, fb, _ in vrows if s == server])
        for (d, i), v in want.items():
            assert got[(server, d, i)] == v


def test_round_robin_example(spark):
    files = spark.createDataFrame([(1, "a", 1), (1, "a", 2), (1, "b", 1), (2, "c", 1)],
                                  "server_id bigint, database_name string, file_id int")
    folders = spark.createDataFrame([(1, "B\\"), (1, "A\\")], "server_id bigint, folder string")
    got = {(r.server_id, r.database_name, r.file_id): r.folder for r in P.place_round_robin(files, folders).collect()}
    assert got == {(1, "a", 1): "A\\", (1, "a", 2): "B\\", (1, "b", 1): "A\\", (2, "c", 1): None}


def test_ring_jobs(spark):
    s = spark.createDataFrame([(5,), (1,), (9,), (5,)], "server_id bigint")
    assert {r.server_id: r.dest_server_id for r in P.ring_jobs(s).collect()} == {1: 5, 5: 9, 9: 1}
    lone = spark.createDataFrame([(4,)], "server_id bigint")
    assert [(r.server_id, r.dest_server_id) for r in P.ring_jobs(lone).collect()] == [(4, 4)]


def test_message_errors_example(spark):
    m = spark.createDataFrame([(1, 1, 1, 0, "a"), (1, 1, 2, 16, "late"), (1, 1, 3, 10, "c"), (1, 0, 9, 11, "first")],
                              "server_id bigint, run_id bigint, seq bigint, severity int, message string")
    r = FL.summarize_errors(m).first()
    assert (r.messages, r.errors, r.error_text) == (4, 2, "first\nlate")


def test_level_inference_examples(spark):
    # made-up log lines for the test
    df = spark.createDataFrame([(None, "\tRestore command: x"), (None, "\tok"), (None, "Command: x"), ("trace", "x"),
                                (" debug", ""), (None, None)], "level string, message string")
    got = [r.l for r in df.select(LG.infer_level(F.col("level"), F.col("message")).alias("l")).collect()]
    assert got == ["DEBUG", "DETAILED", "PROGRESS", "PROGRESS", "DEBUG", "PROGRESS"]


def test_log_blocks_flush_beats_retain_and_open_block(spark):
    rows = [(1, 1, False, False), (1, 2, True, False), (1, 3, True, False), (1, 4, False, False), (1, 5, True, True),
            (1, 6, False, True), (1, 7, True, True), (1, 8, True, False), (1, 9, False, False)]
    df = spark.createDataFrame([(r, s, None, f"m{s}", a, b) for r, s, a, b in rows],
                               "run_id bigint, seq bigint, ts timestamp_ntz, message string, is_retain boolean, is_flush boolean")
    got = sorted((b.start_seq, b.end_seq, b.line_count, b.text, b.complete) for b in LG.log_blocks(df).collect())
    assert got == [(2, 5, 4, "m2\nm3\nm4\nm5", True), (8, 9, 2, "m8\nm9", False)]


def test_block_leaders_chains_cycles_and_absent_blockers(spark):
    ts = "2026-01-01 00:00:00"
    # made-up sessions: a chain, a self-block, a two-session cycle, an absent blocker and a repeat
    rows = [(1, 10, 0), (1, 11, 10), (1, 12, 11), (1, 13, 13), (1, 20, 21), (1, 21, 20), (1, 30, 99), (1, 12, 11)]
    df = spark.createDataFrame([(s, ts, a, b) for s, a, b in rows],
                               "server_id bigint, snapshot_ts string, session_id int, blocking_session_id int"
                               ).withColumn("snapshot_ts", F.col("snapshot_ts").cast("timestamp_ntz"))
    got = {r.session_id: (r.blocked_count, r.is_head, r.rank) for r in S.block_leaders(df).collect()}
    assert got == {10: (2, True, 1), 11: (1, False, 2), 20: (1, False, 3), 21: (1, False, 4), 99: (1, True, 5)}


def test_acks_parse_success_failure_malformed(spark):
    # made-up monitoring-server answers, including broken ones, for the test
    lines = spark.createDataFrame(
        [(1, 'answer [{"response":"success","info":"processed: 3; failed: 1; total: 4; seconds spent: 0.1"}]'),
         (1, 'answer [{"response":"failed","info":"processed: x; failed: 2"}]'),
         (1, 'answer [{"response":5}]'), (None, "Sent items: 3"), (1, "answer[{}]")],
        "server_id bigint, message string")
    got = {r.server_id: r for r in FL.summarize_acks(FL.parse_acks(lines)).collect()}
    a = got[1]
    assert (a.success_lines, a.failure_lines, a.malformed_lines, a.processed, a.failed, a.total) == (1, 1, 2, 3, 3, 4)
    assert got[None].malformed_lines == 1


def test_running_max_across_pieces_equals_window(spark):
    from pyspark.sql import Window

    from fleetlens.operators.ordering import running_max

    rng = random.Random(3)
    rows = [(g, s, rng.choice([None, rng.randint(0, 50)])) for g in range(3) for s in range(rng.randint(0, 30))]
    df = spark.createDataFrame(rows, "g int, s bigint, v int")
    got = running_max(df, ["g"], "s", {"m": F.col("v")}, inclusive=False, piece_rows=4)
    w = Window.partitionBy("g").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("m", F.max("v").over(w))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_number_within_equals_row_number(spark):
    from pyspark.sql import Window

    from fleetlens.operators.ordering import number_within

    rng = random.Random(4)
    rows = [(rng.choice([1, 1, 1, 2, 3]), i, rng.randint(0, 5)) for i in range(200)]
    df = spark.createDataFrame(rows, "g int, id int, v int").repartition(7)
    got = number_within(df, ["g"], [F.col("v"), F.col("id")], "n")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("v", "id")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_duplicate_items_finds_repeated_keys(spark):
    items = spark.createDataFrame([("h", "k", "1"), ("h", "k", "2"), ("h", "j", "3"), (None, "k", "4")],
                                  "host string, key string, value string")
    assert [(r.host, r.key, r.copies) for r in M.duplicate_items(items).collect()] == [("h", "k", 2)]


def test_definition_sets_are_used_from_the_next_reload_while_good(spark):
    def at(text):
        return datetime.datetime.fromisoformat("2026-01-01 " + text)

    sets = {"00:01": [("a", "x")], "00:02": [("b", "x")], "00:10": [("c", "x")], "00:15": [("d", "x"), ("D", "x")], "00:25": [("e", None)],
            "00:31": [("f", "y"), ("g", "x")]}
    d = spark.createDataFrame([(at(t), k, m) for t, rows in sets.items() for k, m in rows], SCHEMAS["metric_definitions"])
    # the sets of 00:01 and 00:02 are replaced by the first reload; 00:15 and 00:25 are broken
    got = sorted((r.metric_key, r.loaded_at, r.replaced_at) for r in M.definition_schedule(d.union(d), ["x", "y"]).collect())
    assert got == [("c", at("00:10"), at("00:40")), ("f", at("00:40"), None), ("g", at("00:40"), None)]


def test_answers_with_other_types_and_more_lines(spark):
    """Sender lines made up for the test."""
    lines = ['answer [{"response":5},{"response":"success"}]', 'answer [{"response":"success","info":"processed: 2"}]\nmore', 'answer [{"response":"no"}]', "answer [oops"]
    frame = spark.createDataFrame([(i, m) for i, m in enumerate(lines)], "i int, message string")
    got = [(r.outcome, r.processed) for r in FL.parse_acks(frame).orderBy("i").collect()]
    assert got == [("malformed", 0), ("success", 2), ("failure", 0), ("malformed", 0)]


def test_metric_that_fails_while_it_runs_leaves_the_others(spark):
    good = spark.createDataFrame([("h", 1)], "host string, n int")
    bad = spark.createDataFrame([("h", "x")], "host string, n string").select("host", F.col("n").cast("int").alias("n"))
    items = M.collect_metrics(spark, [M.Metric("a[?]", good), M.Metric("b[?]", bad), M.Metric("c[?]", good.limit(0))]).collect()
    assert [(r.key, r.error is None) for r in sorted(items, key=lambda r: r.key)] == [("a[n]", True), ("b[?]", False), ("c[?]", False)]


@pytest.mark.parametrize(("size", "parent", "depth"), [(2000, "id - 1", 1999), (120_000, "(id - 1) div 2", 16)])
def test_deep_and_large_group_trees(spark, size, parent, depth):
    groups = spark.range(size).select(F.col("id").cast("int").alias("server_group_id"), F.col("id").cast("string").alias("name"),
                                      F.when(F.col("id") > 0, F.expr(parent)).cast("int").alias("parent_id"))
    assert I.group_paths(groups).agg(F.max("depth")).first()[0] == depth
    servers = groups.select(F.col("server_group_id").cast("bigint").alias("server_id"), "server_group_id")
    got = {r.server_group_id: r.subtree_servers for r in I.group_server_counts(servers, groups).collect()}
    want = [1] * size
    for i in range(size - 1, 0, -1):
        want[i - 1 if depth > 16 else (i - 1) // 2] += want[i]
    assert got == dict(enumerate(want))


def test_permissions_through_nested_roles_that_form_a_cycle(spark):
    p = spark.createDataFrame(
        [(1, "d", 5, "ann", "SQL_USER", None, False, None), (1, "d", 6, "bob", "SQL_USER", None, False, None)],
        "server_id bigint, database_name string, principal_id int, name string, type_desc string, sid string, "
        "is_fixed_role boolean, default_schema_name string")
    m = spark.createDataFrame([(1, "d", 10, 5), (1, "d", 11, 10), (1, "d", 12, 11), (1, "d", 13, 12), (1, "d", 10, 13)],
                              "server_id bigint, database_name string, role_principal_id int, member_principal_id int")
    g = spark.createDataFrame(
        [(1, "d", "DATABASE", 0, 0, 13, "SELECT", "DENY"), (1, "d", "DATABASE", 0, 0, 5, "SELECT", "GRANT"),
         (1, "d", "DATABASE", 0, 0, 0, "CONNECT", "GRANT"), (1, "d", "DATABASE", 0, 0, 6, "CONNECT", "GRANT")],
        "server_id bigint, database_name string, class_desc string, major_id bigint, minor_id int, "
        "grantee_principal_id int, permission_name string, state_desc string")
    got = {(r.principal_id, r.permission_name): (r.state, r.is_direct) for r in A.effective_permissions(p, m, g).collect()}
    assert got == {(5, "SELECT"): ("DENY", False), (5, "CONNECT"): ("GRANT", False), (6, "CONNECT"): ("GRANT", True)}


def test_sum_before_does_not_depend_on_piece_size(spark):
    df = spark.createDataFrame([(g, i, i * g) for g in (1, 2) for i in range(1, 30, 2)], "g int, i int, v int")
    for rows in (4, 1000):
        got = {(r.g, r.i): r.s for r in sum_before(df, ["g"], "i", F.col("v"), "s", piece_rows=rows).collect()}
        assert got == {(g, i): sum(range(1, i, 2)) * g for g in (1, 2) for i in range(1, 30, 2)}


def test_shrink_commands_are_written_in_rank_order(spark, scratch):
    taken = spark.createDataFrame(
        [(7, "b]x", 1, "data", "ROWS", 300, 9, "D:\\"), (7, "a", 2, "log", "LOG", 200, 1, "D:\\")],
        "server_id bigint, database_name string, file_id int, logical_name string, type_desc string, free_pages bigint, "
        "rank int, volume_name string")
    write_shrink_commands(taken, scratch + "/commands")
    lines = [r.value for r in spark.read.text(scratch + "/commands/server_id=7").collect()]
    assert lines == ["USE [a];DBCC SHRINKFILE([log],1)",
                     "USE [b]]x];DBCC SHRINKFILE([data],1,NOTRUNCATE);DBCC SHRINKFILE([data],1,TRUNCATEONLY);"]


def test_volume_with_the_longest_name_that_holds_the_file(spark):
    volumes = spark.createDataFrame(
        [(1, "D:", 5), (1, "d:\\Mnt\\data", 6), (1, "D:\\mnt\\DATA\\", 7), (2, "D:\\", 8), (1, "E:\\x\\", 9)], "server_id bigint, name string, free_bytes bigint")
    paths = ["D:\\a.mdf", "D:\\MNT\\data\\a.mdf", "D:\\mnt\\data2\\a.mdf", "d:\\mnt\\data", "E:\\a.mdf", "a.mdf", "", None, "D:\\\\a.mdf"]
    files = spark.createDataFrame([(1, i, p) for i, p in enumerate(paths)], "server_id bigint, file_id int, physical_name string")
    got = {r.file_id: (r.volume_name, r.volume_free_bytes) for r in C.match_volume(files, volumes).collect()}
    disk, none = ("D:\\", 5), (None, None)
    assert got == {0: disk, 1: ("D:\\mnt\\DATA\\", 7), 2: disk, 3: disk, 4: none, 5: none, 6: none, 7: none, 8: disk}


def test_newest_backup_of_a_copy_among_files(spark):
    """File names are made up for the test; one database is named like another's backup time."""
    jobs = spark.createDataFrame([(1, 1, "Db"), (2, 1, "Db.2026-04-01-000000"), (3, 9, "Db"), (4, 1, "x\\y")], "job_id bigint, source_server_id bigint, source_database string")
    servers = spark.createDataFrame([(1, " H\\I,1433 ")], "server_id bigint, server_name string")
    files = spark.createDataFrame([
        ("f", "h_i.db.FORCOPY.bak", "2026-03-05 10:00:00.9"), ("e", "H_I.DB.2026-04-01-000000.forcopy.BAK", "2026-03-05 10:00:00.1"),
        ("f", "H_I.Db.2026-04-0x-000000.FORCOPY.bak", "2026-05-01 00:00:00"), ("f", "H_I.x_y.FORCOPY.bak", "2026-02-01 00:00:00")], "folder string, file_name string, t string")
    got = P.newest_copy_backups(jobs, servers, files.select("folder", "file_name", F.to_timestamp("t").alias("modified")), F.to_timestamp(F.lit("2026-03-01")))
    stamped = ("H_I.DB.2026-04-01-000000.forcopy.BAK", "e")
    assert {r.job_id: (r.file_name, r.folder) for r in got.collect()} == {1: stamped, 2: stamped, 3: (None, None), 4: (None, None)}
