"""Property tests on generated small tables against brute-force Python."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from regmatch.operators import anti_join, positional_join, semi_join

# A group key from a tiny alphabet (NULL included) and, as in prepared tables,
# a position that is NULL exactly when the group is.
_row = st.tuples(st.sampled_from([None, "A", "B", "C"]), st.integers(1, 3), st.integers(0, 9))
_rows = st.lists(_row, max_size=12)
_SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _table(spark, rows, value):
    data = [(g, None if g is None else m, v) for g, m, v in rows]
    return spark.createDataFrame(data, f"g string, m bigint, {value} bigint"), data


def _brute_full_outer(left, right):
    out = []
    matched_right = set()
    for l in left:
        hits = [(j, r) for j, r in enumerate(right) if r[0] == l[0] and r[1] == l[1]]
        for j, r in hits:
            matched_right.add(j)
            out.append((l[0], l[1], l[2], r[2]))
        if not hits:
            out.append((l[0], l[1], l[2], None))
    out += [(r[0], r[1], None, r[2]) for j, r in enumerate(right) if j not in matched_right]
    return Counter(out)


@_SETTINGS
@given(_rows, _rows)
def test_positional_join_is_a_null_safe_full_outer_join(spark, lrows, rrows):
    left, ldata = _table(spark, lrows, "a")
    right, rdata = _table(spark, rrows, "b")
    got = Counter(tuple(r) for r in positional_join(left, right, ["g", "m"]).collect())
    assert got == _brute_full_outer(ldata, rdata)


@_SETTINGS
@given(_rows, _rows)
def test_semi_and_anti_split_every_row(spark, lrows, rrows):
    left, ldata = _table(spark, lrows, "a")
    right, rdata = _table(spark, rrows, "b")
    keys = {r[0] for r in rdata if r[0] is not None}
    semi = Counter(tuple(r) for r in semi_join(left, right, "g").collect())
    anti = Counter(tuple(r) for r in anti_join(left, right, "g").collect())
    assert semi == Counter(r for r in ldata if r[0] in keys)
    assert anti == Counter(r for r in ldata if r[0] not in keys)


_memberships = st.lists(st.tuples(st.integers(0, 15), st.integers(0, 8)), max_size=30)


@_SETTINGS
@given(_memberships, st.integers(0, 4))
def test_connected_components_match_union_find(spark, tmp_path_factory, memberships, extra_nodes):
    from regmatch.operators.components import connected_components

    pairs = sorted({(f"n{n:02d}", f"l{k}") for n, k in memberships})
    names = sorted({n for n, _ in pairs} | {f"z{i}" for i in range(extra_nodes)})
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    by_link = {}
    for n, k in pairs:
        by_link.setdefault(k, []).append(n)
    for members in by_link.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    want = {n: min(x for x in names if find(x) == find(n)) for n in names}
    nodes = spark.createDataFrame([(n,) for n in names], "node string")
    links = spark.createDataFrame(pairs, "node string, link string")
    work = str(tmp_path_factory.mktemp("components"))
    got = {r.node: r.label for r in connected_components(spark, nodes, links, work).collect()}
    assert got == want
