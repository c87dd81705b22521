"""Properties over generated inputs: item counts, placement limits, independence from partitioning."""

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.operators import capacity as C
from fleetlens.operators import metrics as M
from fleetlens.operators import placement as P
from fleetlens.operators import sessions as S
from fleetlens.sources.tables import read_table

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

cells = st.one_of(st.none(), st.integers(-5, 5))


@SETTINGS
@given(st.lists(st.tuples(st.text(max_size=3), cells, cells, st.booleans()), max_size=12))
def test_items_are_rows_times_value_columns(spark, rows):
    df = spark.createDataFrame(rows, "name string, a int, b int, c boolean")
    assert M.to_items(df, "k[?name,?]").count() == 3 * len(rows)


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(1, 3), st.integers(0, 4), st.sampled_from([0, 1, 2, 4]), st.integers(1, 80)), max_size=20),
    st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["A", "B", "C"]), st.integers(0, 150),
                       st.sampled_from([[], ["D"], ["L"], ["D", "L"]])), max_size=6),
)
def test_placement_never_overfills_or_breaks_type_rules(spark, files, vols):
    files = list({(s, i): (s, i, t, z) for s, i, t, z in files}.values())
    vols = list({(s, n): (s, n, f, t) for s, n, f, t in vols}.values())
    fdf = spark.createDataFrame([(s, "db", i, t, z) for s, i, t, z in files],
                                "server_id bigint, database_name string, file_id int, type_code int, size_bytes bigint")
    vdf = spark.createDataFrame(vols, "server_id bigint, name string, free_bytes bigint, tags array<string>")
    placed = {(r.server_id, r.file_id): r for r in P.place_biggest_first(fdf, vdf).collect()}
    assert len(placed) == len(files)
    used = {}
    for s, i, t, z in files:
        r = placed[(s, i)]
        if r.volume_name is None:
            assert r.error == "no volume"
            continue
        tags = next(tg for vs, n, _, tg in vols if vs == s and n == r.volume_name)
        assert not tags or ("D" in tags and t == 0) or ("L" in tags and t == 1)
        used[(s, r.volume_name)] = used.get((s, r.volume_name), 0) + z
        assert r.free_after >= 0
    for (s, n), total in used.items():
        assert total <= next(f for vs, vn, f, _ in vols if vs == s and vn == n)


def test_ranks_do_not_depend_on_partitioning(spark, sf001):
    files = read_table(spark, sf001, "db_files")
    one = C.rank_files(files.coalesce(1)).select(*C.FILE_KEY, "rank")
    many = C.rank_files(files.repartition(13, F.rand(1))).select(*C.FILE_KEY, "rank")
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


@given(st.lists(st.integers(-1, 11), max_size=12))
def test_blocked_counts_match_walks_along_every_chain(waits):
    parent = [w if w < len(waits) and w != i else -1 for i, w in enumerate(waits)]
    blocked = [set() for _ in parent]
    for i in range(len(parent)):
        at = parent[i]
        while at != -1 and i not in blocked[at]:
            blocked[at].add(i)
            at = parent[at]
    assert S._blocked_counts(np.array(parent, dtype=np.int64)).tolist() == [len(b - {i}) for i, b in enumerate(blocked)]


def test_a_long_chain_of_waits():
    assert S._blocked_counts(np.arange(-1, 29_999)).tolist() == list(range(29_999, -1, -1))


@given(
    st.lists(st.tuples(st.sampled_from([0, 1, 2, 4]), st.integers(0, 60)), max_size=15),
    st.lists(st.tuples(st.integers(0, 120), st.sampled_from([None, [], ["D"], ["L"], ["D", "L"]])), max_size=7),
)
def test_each_file_goes_to_the_roomiest_volume_that_takes_it(files, vols):
    frame = pd.DataFrame([(1, "db", i, t, z) for i, (t, z) in enumerate(files)], columns=["server_id", "database_name", "file_id", "type_code", "size_bytes"])
    volumes = pd.DataFrame([(f"V{i}", f, t) for i, (f, t) in enumerate(vols)], columns=["name", "free_bytes", "tags"])
    free, want = {f"V{i}": f for i, (f, _) in enumerate(vols)}, []
    for i, (kind, size) in sorted(enumerate(files), key=lambda f: (-f[1][1], f[0])):
        fits = [f"V{k}" for k, (_, tags) in enumerate(vols) if free[f"V{k}"] >= size and (not tags or {0: "D", 1: "L"}.get(kind) in tags)]
        best = min(fits, key=lambda name: (-free[name], name), default=None)
        if best:
            free[best] -= size
        want.append((i, best, free[best] if best else None))
    got = P._place_server(frame, volumes)
    assert [(i, v, None if pd.isna(f) else f) for i, v, f in zip(got["file_id"], got["volume_name"], got["free_after"], strict=True)] == want
