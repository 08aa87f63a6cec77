"""Graph and identity jobs against a brute-force union-find over the same tables."""

import pytest

from adpulse.operators import graph
from adpulse.operators.profiles import merge_profiles
from adpulse.plans import graphs, identity, records
from conftest import duck, rows_of


class UnionFind:
    def __init__(self):
        self.parent = {}

    def add(self, x):
        self.parent.setdefault(x, x)

    def find(self, x):
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        self.add(a)
        self.add(b)
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)

    def labels(self):
        # The root is always the smallest member because unions keep the smaller root.
        return {x: self.find(x) for x in self.parent}


def _friend_labels(d):
    con = duck(d)
    uf = UnionFind()
    for (i,) in con.sql("SELECT id FROM people").fetchall():
        uf.add(i)
    for s, t in con.sql("SELECT src, dst FROM friend_links").fetchall():
        uf.union(s, t)
    return uf.labels(), dict(con.sql("SELECT id, name FROM people").fetchall())


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_connected_components_and_circles(spark, request, which):
    d = request.getfixturevalue(which)
    labels, names = _friend_labels(d)
    got = dict(graphs.connected_components_job(spark, d).collect())
    assert got == labels
    members = {}
    for v, c in labels.items():
        members.setdefault(c, set()).add(v)
    circles = {r.component: (r.ids, r.names) for r in graphs.friend_circles_job(spark, d).collect()}
    assert set(circles) == set(members)
    for c, ids in members.items():
        assert circles[c][0] == sorted(ids)
        assert circles[c][1] == sorted({names[i] for i in ids if names.get(i) is not None})
    sizes = {r.component: (r.size, r.ids) for r in graphs.component_members_job(spark, d).collect()}
    assert sizes == {c: (len(ids), sorted(ids)) for c, ids in members.items()}
    assert rows_of(graphs.component_names_job(spark, d).collect()) == rows_of((i, labels[i], n) for i, n in names.items())


def test_connected_components_example(spark):
    pairs = [(1, 133), (2, 133), (9, 133), (6, 133), (6, 138), (16, 138), (21, 138), (44, 138), (7, 158), (5, 158)]
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
    got = dict(graph.connected_components(edges).collect())
    assert got == {**{v: 1 for v in (1, 2, 6, 9, 16, 21, 44, 133, 138)}, **{v: 5 for v in (5, 7, 158)}}


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_name_groups(spark, request, which):
    d = request.getfixturevalue(which)
    uf = UnionFind()
    for (line,) in duck(d).sql("SELECT line FROM name_groups").fetchall():
        names = [n for n in line.split("\t") if n != ""]
        for n in names:
            uf.add(n)
        for n in names[1:]:
            uf.union(names[0], n)
    labels = uf.labels()
    assert dict(graphs.cooccurrence_groups_job(spark, d).collect()) == labels
    groups = {}
    for n, c in labels.items():
        groups.setdefault(c, set()).add(n)
    got = {r.component: r.names for r in graphs.name_group_circles_job(spark, d).collect()}
    assert got == {c: sorted(ns) for c, ns in groups.items()}


def _alias_rows(d):
    return [a for (_, a) in duck(d).sql(records.USER_ALIASES_PER_RECORD_SQL).fetchall()]


def _is_placeholder(alias):
    value = alias.split("#", 1)[1]
    return value != "" and set(value) <= {"0", ":"}


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
@pytest.mark.parametrize("ignore", [False, True])
def test_resolve_identities(spark, request, which, ignore):
    d = request.getfixturevalue(which)
    uf = UnionFind()
    for aliases in _alias_rows(d):
        kept = [a for a in aliases if not (ignore and _is_placeholder(a))]
        for a in kept:
            uf.add(a)
        for a in kept[1:]:
            uf.union(kept[0], a)
    job = identity.resolve_identities_without_placeholders_job if ignore else identity.resolve_identities_job
    assert dict(job(spark, d).collect()) == uf.labels()


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_link_records(spark, request, which):
    d = request.getfixturevalue(which)
    carriers = {}
    for s, aliases in duck(d).sql(records.USER_ALIASES_PER_RECORD_SQL).fetchall():
        for a in aliases:
            carriers.setdefault(a, set()).add(s)
    want = {(min(ss), s) for ss in carriers.values() for s in ss}
    got = {(r.src, r.dst) for r in identity.link_records_job(spark, d).collect()}
    assert got == want


SHARED_IDENTIFIER_COUNTS_SQL = """
WITH a AS ({aliases}), k AS ({keys}),
x AS (SELECT a.sessionid, unnest(a.aliases) AS alias, k.user_key FROM a POSITIONAL JOIN k)
SELECT alias, count(DISTINCT sessionid) AS records, count(*) AS rows, count(DISTINCT user_key) AS user_keys
FROM x GROUP BY alias
"""


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_shared_identifier_counts(spark, request, which):
    d = request.getfixturevalue(which)
    sql = SHARED_IDENTIFIER_COUNTS_SQL.format(
        aliases=records.USER_ALIASES_PER_RECORD_SQL, keys=records.USER_KEY_PER_RECORD_SQL
    )
    got = identity.shared_identifier_counts_job(spark, d).collect()
    assert rows_of(got) == rows_of(duck(d).sql(sql).fetchall())


def test_growing_tables_are_not_broadcast(spark):
    edges = spark.createDataFrame([(2, 1), (3, 2), (9, 8)], "hi bigint, lo bigint")
    people = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, name string")
    cc = graph.connected_components(edges.selectExpr("hi AS src", "lo AS dst"), people.select("id"))
    steps = [graph._large_star(edges), graph._small_star(edges), cc, graph.component_members(cc), graph.component_names(cc, people), graph.component_circles(cc, people)]
    for df in steps:
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()


def test_rounds_handle_numbers_in_place_of_texts(spark, monkeypatch):
    seen, settle = [], graph._settle
    monkeypatch.setattr(graph, "_settle", lambda e, n: seen.append(dict(e.dtypes)) or settle(e, n))
    edges = spark.createDataFrame([("b", "a"), ("b", "\u00e9"), ("z", "Z"), ("q", "q"), (None, "x")], "src string, dst string")
    alone = spark.createDataFrame([("",), (None,), ("a",)], "id string")
    got = dict(graph.connected_components(edges, alone).collect())
    assert got == {"a": "a", "b": "a", "\u00e9": "a", "z": "Z", "Z": "Z", "q": "q", "": ""}
    assert seen == [{"hi": "bigint", "lo": "bigint"}]


def _log(spark, *records):
    """Log records (sessionid, imei, mac) without other device ids."""
    columns = ["imei", "mac", "idfa", "openudid", "androidid"]
    columns += [c + kind for kind in ("md5", "sha1") for c in columns]
    return spark.createDataFrame(
        [(*r, *[""] * 13) for r in records], ", ".join(f"{c} string" for c in ["sessionid", *columns])
    )


def test_merged_profiles_broadcast_no_identity_map(spark):
    profiles = spark.range(1, 4).selectExpr("concat('u', id) user_key", "'t' tag", "id weight")
    persons = spark.range(1, 3).selectExpr("concat('u', id) user_key", "'u1' person_id")
    merged = merge_profiles(profiles, persons)
    assert "Broadcast" not in merged._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in merged.collect()] == [("u1", "t", 3)]
