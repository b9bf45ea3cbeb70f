"""Groups of near fingerprints against all pairs compared."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from regmatch.llm import jobs, simhash
from tests.llm import plain
from tests.llm.corpus import documents, table


def near_codes(rng, centres=40, copies=12, bits=3):
    """Made-up codes in clusters, and as many far from any other."""
    codes = set()
    for centre in rng.integers(0, 1 << 64, centres, dtype=np.uint64):
        for _ in range(copies):
            codes.add(int(centre) ^ sum(1 << int(b) for b in rng.integers(0, 64, bits)))
    return np.array([*codes, *rng.integers(0, 1 << 64, len(codes), dtype=np.uint64)], np.uint64)


def groups(codes, root):
    found = {}
    for code, of in zip(codes.tolist(), root):
        found.setdefault(int(of), set()).add(code)
    return {frozenset(group) for group in found.values()}


def all_pairs(codes, differing):
    some = codes.tolist()
    return groups(codes, plain.components(list(range(len(some))), lambda i, j: (some[i] ^ some[j]).bit_count() <= differing))


def test_tree_joins_what_all_pairs_join():
    for seed, differing in enumerate((0, 1, 4, 4, 9)):
        codes = np.unique(near_codes(np.random.default_rng(seed)))
        tree = simhash.GrayTree(codes)
        assert groups(tree.codes, tree.joined(differing)) == all_pairs(codes, differing)
    for few in (np.array([7], np.uint64), np.array([7, 6], np.uint64)):
        assert len(set(simhash.GrayTree(few).joined(4))) == 1


def test_near_codes_agree_on_a_choice_of_stretches():
    rng = np.random.default_rng(1)
    for count in (10, 10 ** 9, 10 ** 11):
        masks = simhash.agreements(count, 4)
        for _ in range(300):
            change = sum({1 << int(b) for b in rng.integers(0, 64, 4)})
            assert any(change & mask == 0 for mask in masks)
    assert len(simhash.agreements(10, 4)) == 5 < len(simhash.agreements(10 ** 11, 4))


def test_tasks_cut_into_parts_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TOGETHER", 32)
    codes = np.unique(near_codes(np.random.default_rng(5), centres=6, copies=60))
    links = simhash.linked_codes(spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "node long")).collect()
    of = {}
    for node, link in links:
        of.setdefault(link, set()).add(node)
    joined = [set(group) for group in of.values()]
    want = [{int(np.uint64(c).view(np.int64)) for c in group} for group in all_pairs(codes, 4) if len(group) > 1]
    for group in want:  # every group is connected over the links, and no link leaves it
        reached = {next(iter(group))}
        while True:
            more = set().union(reached, *[some for some in joined if some & reached])
            if more == reached:
                break
            reached = more
        assert reached == group
    assert {node for node, _ in links} == set().union(*want)


def test_groups_are_those_of_all_pairs(spark):
    rows = documents()
    rows += [(5000 + i, " ".join(rows[6][1].split()[i:]), None, None, 0, "s", "l", 1) for i in range(5)]
    rows += [((1 << 60) + 1, None, None, None, 0, "s", "l", 1), ((1 << 60) + 2, "A b\tc", None, None, 0, "s", "l", 1), (None, "a B c", None, None, 0, "s", "l", 1),
             (5001, "x", None, None, 0, "s", "l", 1)]
    got = Counter(map(tuple, simhash.fingerprint_groups(table(spark, rows)).collect()))
    ids, prints = [row[0] for row in rows], [plain.simhash(row[1]) for row in rows]
    smallest = plain.components(ids, lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    assert got == Counter(zip(ids, np.array(prints, np.uint64).view(np.int64).tolist(), smallest))
    assert len(set(smallest)) < len(set(ids))


def test_long_texts_are_counted_in_pieces():
    text = " ".join(str(i % 70001) for i in range(140_000))
    assert np.uint64(plain.simhash(text)).view(np.int64) == simhash.fingerprint(text.encode())


def test_job_spells_fingerprints(spark, tmp_path):
    table(spark).where("doc_id < 40").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.fingerprint for r in jobs.group_fingerprints(spark, str(tmp_path)).collect()}
    assert got == {row[0]: f"{plain.simhash(row[1]):016x}" for row in documents() if row[0] < 40}


def test_no_documents(spark):
    assert simhash.fingerprint_groups(table(spark).where(F.lit(False))).collect() == []
