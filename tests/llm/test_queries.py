"""What the jobs over a data folder return, against plain versions, on small made-up documents."""

import hashlib
import re
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest

from regmatch.llm import jobs, near_duplicates, packing, repeated_passages, toxicity
from tests.llm.corpus import documents, table, word_file
from tests.llm.plain import LOWER, components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LARGE = 2**53  # whole numbers from here on are rounded as floats


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = table(spark)
    docs.write.parquet(f"{path}/documents.parquet")
    docs.selectExpr("doc_id", "cast(doc_id % 4 = 0 as int) as toxic").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def texts():
    return {row[0]: row[1] or "" for row in documents()}


def digest(data):
    return hashlib.sha256(data).hexdigest()


def test_fingerprints_cover_the_edited_text(spark, folder, texts):
    down = sorted(texts, reverse=True)
    rows = {r.doc_id: r for r in jobs.fingerprint_documents(spark, folder).collect()}
    for i, after in zip(down, down[1:] + down[:1]):
        cut = len(texts[i]) // 3
        edited = texts[i][:len(texts[i]) - cut] + texts[after][:cut]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(texts[i]), digest(edited.encode()))


@pytest.mark.parametrize("job", [jobs.identify_languages, jobs.score_toxicity])
def test_a_fifth_is_held_out(spark, folder, texts, job):
    rows = job(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: crc32(str(i).encode()) % 5 == 0 for i in texts}
    assert all(0 <= r.score <= 1 for r in rows)
    if job is jobs.score_toxicity:
        assert all(r.predicted == int(r.score >= 0.5) for r in rows)
    else:
        assert {r.doc_id for r in rows if r.lang_pred == "und"} == {i for i, t in texts.items() if not any(map(str.isalpha, t))}


def test_sources_get_their_weights(spark, folder, texts):
    sizes, source = {i: len(WORD.findall(t)) for i, t in texts.items()}, {r[0]: r[3] for r in documents()}
    whole = defaultdict(int)
    for i, n in sizes.items():
        whole[source[i]] += n
    order = sorted(whole, key=lambda s: (s is None, s))
    weight, left, capped = dict(zip(order, (5, 2, 1) * len(order))), 1.5 * sum(whole.values()), {}
    while True:
        free = [s for s in order if s not in capped]
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if share[s] > 2 * whole[s]]
        if not above:
            break
        for s in above:
            capped[s] = 2 * whole[s]
            left -= capped[s]
    target, taken = {**share, **capped}, defaultdict(int)
    for r in jobs.mix_sources(spark, folder).collect():
        assert (r.size, r.source_size) == (sizes[r.doc_id], whole[source[r.doc_id]])
        assert r.target == pytest.approx(target[source[r.doc_id]]) and 0 <= r.taken <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in order)


def test_near_duplicates_keep_the_smallest_id(spark, folder, texts):
    ids = sorted(texts)
    words = [WORD.findall(texts[i].translate(LOWER)) for i in ids]
    sets = [{tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set() for w in words]
    linked = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    want = {i: (len(s), c, i == c) for i, s, c in zip(ids, sets, components(ids, linked))}
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in jobs.near_duplicates_of(spark, folder).collect()} == want


def test_lines_are_counted(spark, folder, texts):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    first, want = {}, {}
    for i in sorted(texts):
        lines = texts[i].split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first.setdefault(key(x), i) == i]
        want[i] = (len(lines), len(lines) - len(kept), digest("\n".join(kept).encode()))
    assert {r[0]: tuple(r[1:]) for r in jobs.drop_repeated_lines(spark, folder).collect()} == want


def test_removed_runs_are_counted(spark, folder, texts):
    seen, want = set(), {}
    for i in sorted(texts):
        data = texts[i].encode()
        strings, gone = [data[j:j + 50] for j in range(len(data) - 49)], bytearray(len(data))
        for j, s in enumerate(strings):
            if s in seen:
                gone[j:j + 50] = b"\1" * 50
        seen.update(strings)
        runs = len(re.findall(b"\1+", bytes(gone)))
        want[i] = (len(data), sum(gone), runs, digest(bytes(b for b, g in zip(data, gone) if not g)))
    assert {r[0]: tuple(r[1:]) for r in jobs.cut_repeated_passages(spark, folder).collect()} == want


@pytest.mark.parametrize("percent", [50, 60, 80, 85])
def test_bands_find_pairs_at_the_threshold(percent):
    rng, (bands, height) = np.random.default_rng(percent), near_duplicates.banding(percent)
    permutations = (near_duplicates.mixed(np.arange(1, bands * height // 2 + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
    keys = lambda s: near_duplicates.band_keys(near_duplicates.signature(s, permutations), bands)
    missed = 0
    for n in [20] * 700 + [100] * 300:
        values, common = rng.integers(0, 1 << 63, n).astype(np.uint64), -(-n * percent // 100)
        side = (n - common) // 2
        missed += not (keys(values[:common + side]) == keys(np.concatenate([values[:common], values[common + side:]]))).any()
    assert missed <= 3


def test_large_ids_stay_exact_beside_a_null(spark):
    text = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(LARGE, text), (LARGE + 1, "another text of its own"), (None, "no id"), (LARGE + 3, text)],
                                 "doc_id long, text string").coalesce(1)
    ids = {LARGE, LARGE + 1, LARGE + 3, None}
    assert {r.doc_id for r in packing.pack_documents(docs, word_file()).collect()} == ids
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()} == {
        LARGE: LARGE, LARGE + 1: LARGE + 1, LARGE + 3: LARGE, None: None}
    cut = {r.doc_id: r.n_removed for r in repeated_passages.cut_repeated(docs).collect()}
    assert cut == {LARGE: 0, LARGE + 1: 0, LARGE + 3: len(text), None: 0}


def test_marginals_equal_those_of_all_taggings():
    rng = np.random.default_rng(4)
    lengths, after_clean, after_toxic = np.array([1, 4, 6]), -0.7, 1.3
    own = rng.normal(size=lengths.sum())
    got, pairs = toxicity.marginals(own, lengths, after_clean, after_toxic)
    for start, n in zip(np.cumsum(lengths) - lengths, lengths):
        tags = np.array([[t >> i & 1 for i in range(n)] for t in range(1 << n)])
        before = np.concatenate([np.zeros((1 << n, 1), int), tags[:, :-1]], 1)  # a line begins as after a clean word
        score = tags @ own[start:start + n] + (tags * np.where(before == 1, after_toxic, after_clean)).sum(1)
        chance = np.exp(score) / np.exp(score).sum()
        assert got[start:start + n] == pytest.approx(chance @ tags)
        assert pairs[start:start + n] == pytest.approx(chance @ (tags * before))
