"""Corpus operators against plain versions of the same work, on small made-up documents."""

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regmatch.llm import (languages, line_index, mixing, near_duplicates, packing, repeated_passages, search, sketches,
                          token_files, toxicity)
from tests.llm.corpus import documents, table, word_file

LOWER = {c: c + 32 for c in range(65, 91)}
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark).cache()


@pytest.fixture(scope="module")
def texts():
    return {row[0]: row[1] or "" for row in documents()}


def ids_of(text, end):
    return [*Tokenizer.from_file(word_file()).encode(text, add_special_tokens=False).ids, end]


def test_packing_keeps_every_token_once(docs, texts):
    pieces = packing.token_pieces(docs, word_file(), 256, keep_ids=True).cache()
    placed = packing.pack(pieces.drop("ids"), 256)
    rows = sorted((r.sequence_id, r.offset, r.length) for r in placed.collect())
    ends = defaultdict(int)
    for sequence, offset, length in rows:
        assert offset == ends[sequence]
        ends[sequence] += length
    assert max(ends.values()) <= 256
    gaps = []  # plain best fit, longest piece first
    for length in sorted((length for _, _, length in rows), reverse=True):
        gap = min((g for g in gaps if g >= length), default=None)
        if gap is None:
            gap = 256
        else:
            gaps.remove(gap)
        gaps.append(gap - length)
    assert len(ends) <= 1.01 * len(gaps) + 1
    whole = defaultdict(bytes)
    for r in sorted(pieces.collect(), key=lambda r: (r.doc_id, r.piece)):
        whole[r.doc_id] += r.ids
    assert {i: np.frombuffer(b, "<u4").tolist() for i, b in whole.items()} == {i: ids_of(t, 0) for i, t in texts.items()}
    sequences = packing.assemble(placed, pieces).collect()
    assert sorted(len(r.ids) // 4 for r in sequences) == sorted(ends.values())


@pytest.mark.parametrize("lengths", [[], [256], [1] * 1000, [100] * 7, [*range(1, 257)] * 3, [200, 56, 128, 128, 3]])
def test_packing_wastes_little_whatever_the_shards(spark, lengths):
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long")
    gaps = []  # plain best fit, longest piece first
    for length in sorted(lengths, reverse=True):
        gap = min((g for g in gaps if g >= length), default=256)
        if gap in gaps:
            gaps.remove(gap)
        gaps.append(gap - length)
    for shard_pieces in (40, 10_000):
        rows = packing.pack(pieces, 256, shard_pieces).collect()
        assert sorted((r.doc_id, r.length) for r in rows) == list(enumerate(lengths))
        ends = Counter()
        for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
            assert r.offset == ends[r.sequence_id]
            ends[r.sequence_id] += r.length
        assert max(ends.values(), default=0) <= 256
        assert len(ends) <= 1.01 * len(gaps)


def test_token_blocks_round_trip():
    rng = np.random.default_rng(1)
    for ids in ([], [7], [2**32 - 1, 0], rng.integers(0, 50, 5000), np.append(rng.integers(9, 99, 999), 2**31)):
        ids = np.array(ids, "<u4")
        assert (token_files.decode_block(token_files.encode_block(ids)) == ids).all()


def test_token_files_round_trip(docs, texts):
    got = sorted(tuple(r) for r in token_files.token_file_index(docs, word_file()).collect())
    start, want = 0, []
    for i in sorted(texts):
        ids = np.array(ids_of(texts[i], 1), "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == want


def test_sketches_tell_the_difference(docs, texts):
    pieces = lambda text: set(re.findall(sketches.PIECE, text))
    near = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    down = sorted(texts, reverse=True)
    got = {r.doc_id: r for r in sketches.compare_with_edits(docs).collect()}
    assert len(got) == len(texts)
    for i, after in zip(down, down[1:] + down[:1]):
        text, cut = texts[i], len(texts[i]) // 3
        edited = text[:len(text) - cut] + texts[after][:cut]
        assert got[i].near_edited == pytest.approx(near(pieces(text), pieces(edited)))
        assert got[i].near_next == pytest.approx(near(pieces(text), pieces(texts[after])))
    prints = defaultdict(set)
    for i, r in got.items():
        prints[texts[i]].add(r.fingerprint)
    assert all(len(found) == 1 for found in prints.values())


def test_sketches_move_texts_once(spark, docs, tmp_path):
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(broadcast)
    spark.conf.set(broadcast, "-1")  # as for tables of any size
    docs.write.parquet(str(tmp_path / "docs"))
    rows = sketches.edited_digests(spark.read.parquet(str(tmp_path / "docs")).select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("doc_id", "text")))
    rows.collect()
    spark.conf.set(broadcast, before)
    assert "ReusedExchange" in rows._jdf.queryExecution().executedPlan().toString()


def test_languages_and_mixtures(spark):
    # made-up languages of different syllables
    speak = lambda syllables, seed: " ".join("".join(np.random.default_rng([seed, i]).choice(syllables, 3)) for i in range(40))
    first, second = ["ka", "to", "mi", "ru"], ["sch", "ein", "ung", "ber"]
    rows = [(i, speak((first, second)[i % 2], i), ("aa", "bb")[i % 2]) for i in range(80)]
    learned = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.fit_languages(learned)
    tests = [(1, speak(first, 901)), (2, speak(second, 902)), (3, speak(first, 903) + " " + speak(second, 904)), (4, None), (5, "12 !"), (6, "")]
    got = {r.doc_id: r for r in languages.document_languages(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 4, 5, 6)] == ["aa", "bb", "und", "und", "und"]
    assert len(got[1].shares) == 1 and sorted(s.lang for s in got[3].shares) == ["aa", "bb"]
    assert 0.3 < got[3].score < 0.8


def test_rare_languages_are_learned(spark):
    # made-up languages: one of very many texts, five of a single one
    common = spark.range(60_000).selectExpr("concat('kato miru ', id) as text", "'aa' as lang")
    rare = spark.createDataFrame([(f"schein berung {i}", f"b{i}") for i in range(5)], "text string, lang string")
    assert languages.fit_languages(common.unionByName(rare)).names == ["aa", "b0", "b1", "b2", "b3", "b4"]


def test_search_finds_the_best(docs, texts):
    queries = docs.where("doc_id % 4 = 0").selectExpr("doc_id as query_id", "text")
    got = defaultdict(list)
    for r in search.search(docs, queries, 5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.doc_id, round(r.score, 6)))
    words = {i: Counter(WORD.findall(t.translate(LOWER))) for i, t in texts.items()}
    held, sizes = Counter(w for c in words.values() for w in c), {i: sum(c.values()) for i, c in words.items()}
    mean, n = sum(sizes.values()) / len(sizes), len(words)
    for q in (i for i in texts if i % 4 == 0):
        scores = {i: sum(np.log(1 + (n - held[w] + 0.5) / (held[w] + 0.5)) * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * sizes[i] / mean))
                         for w in words[q] if w in c) for i, c in words.items() if i != q}
        best = sorted((-round(s, 6), i) for i, s in scores.items() if s)[:5]
        assert got[q] == [(i, -s) for s, i in best]


@pytest.mark.parametrize("budget", [0, 1, 57, 5_000, 40_001, 10**7])
def test_budgets_are_met(budget):
    lengths, counts = np.array([1, 3, 50, 700, 20_000]), np.array([5, 9, 30, 40, 3])
    take = mixing.fit_budget(lengths, counts, budget)
    assert (take >= 0).all() and (take <= counts).all()
    assert (take * lengths).sum() == min(budget, (lengths * counts).sum())


def test_mix_meets_targets(docs, texts):
    rows = mixing.mix_sources(docs).collect()
    assert {r.doc_id: r.size for r in rows} == {i: len(WORD.findall(t)) for i, t in texts.items()}
    by_source = defaultdict(list)
    for r in rows:
        assert 0 <= r.copies <= 2
        by_source[r.source].append(r)
    assert sum(r[0].target for r in by_source.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    for found in by_source.values():
        assert sum(r.size * r.copies for r in found) == pytest.approx(found[0].target, abs=1)
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(5)).collect())


def test_toxic_spans(spark):
    rng = np.random.default_rng(3)
    words = np.array([f"w{i}" for i in range(300)], object)
    rows = []
    for i in range(600):
        text = rng.choice(words, 40)
        if i % 5 == 0:  # "grumblo" and its endings stand for toxic words
            text[rng.integers(40)] = "grumblo" + rng.choice(["", "s", "ing"])
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    learned = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(learned.where("doc_id < 400"))
    tests = learned.where("doc_id >= 400").drop("toxic").unionByName(spark.createDataFrame([(-1, None), (-2, "")], "doc_id long, text string"))
    for r in toxicity.score_toxicity(tests, model).collect():
        assert (r.score >= 0.5) == (r.doc_id >= 0 and r.doc_id % 5 == 0)
        assert [r.text[s.start:s.end].startswith("grumblo") for s in r.spans] == [True] * (r.doc_id >= 0 and r.doc_id % 5 == 0)


def test_many_copies_leave_other_toxic_texts_in_the_sample(spark):
    # made-up texts, in which "grumblo" stands for a toxic word
    rows = [("one text with many copies", 1)] * 3000 + [(f"w{i} grumblo w{i % 7}", 1) for i in range(90)] + [(f"w{i} calm w{i % 7}", 0) for i in range(400)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"), sample=200)
    scores = toxicity.score_toxicity(spark.createDataFrame([("x1 grumblo x2",), ("x1 calm x2",)], "text string"), model).collect()
    assert [r.score >= 0.5 for r in scores] == [True, False]


def test_near_duplicate_groups(docs, texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)  # so that families take several blocks
    sets = {}
    for i, text in texts.items():
        w = WORD.findall(text.translate(LOWER))
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), label[i]) for i in sets}
    assert len(set(label.values())) < len(sets) - 10


def test_bands_are_linked_without_a_shuffle_ahead(docs, monkeypatch):
    plans, components = [], near_duplicates.connected_components

    def linked(spark, nodes, links, work, **names):
        plans.append(links._jdf.queryExecution().executedPlan().toString())
        return components(spark, nodes, links, work, **names)

    monkeypatch.setattr(near_duplicates, "connected_components", linked)
    near_duplicates.near_duplicate_groups(docs)
    assert "Exchange" not in plans[0]


def test_settled_blocks_never_meet(spark):
    """Of a family of 1,000 copies and 10 others, only pairs with a block of the others are left to compare."""
    members = spark.range(1010).selectExpr("id AS node", "0L AS label", "1010L AS members", "100L AS n_shingles", "20 AS at")
    pairs = near_duplicates._blocks(members, spark.range(1000).selectExpr("id AS node")).collect()
    met = {}
    for r in pairs:
        met.setdefault(r.pair, set()).add(r.node)
    assert all(nodes & set(range(1000, 1010)) for nodes in met.values())
    assert set().union(*met.values()) == set(range(1010)) and len(pairs) == 1000 + 10 * 5


def test_filter_forgets():
    keys = np.random.default_rng(2).integers(-2**63, 2**63 - 1, 30_000)
    found = line_index.CuckooFilter.of(keys[:20_000])
    assert found.has(keys[:20_000]).all() and found.has(keys[20_000:]).mean() < 0.01
    found.remove(keys[:10_000])
    assert found.has(keys[10_000:20_000]).all() and found.has(keys[:10_000]).mean() < 0.01


def without_repeats(texts):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    first, out = {}, {}
    for i in sorted(texts):
        lines = texts[i].split("\n")
        out[i] = "\n".join(x for x in lines if len(key(x)) < 10 or first.setdefault(key(x), i) == i)
    return out


def test_lines_can_be_added_and_removed(docs, texts):
    early, late = docs.where("doc_id < 200"), docs.where("doc_id >= 200")
    index = line_index.add_documents(line_index.build_index(early, shards=3), late)
    both = {r.doc_id: r.text or "" for r in line_index.drop_repeated_lines(docs, index).collect()}
    assert both == without_repeats(texts)
    index = line_index.remove_documents(index, early)
    left = {r.doc_id: r.text or "" for r in line_index.drop_repeated_lines(late, index).collect()}
    assert left == without_repeats({i: t for i, t in texts.items() if i >= 200})


def test_repeated_passages_are_cut(docs, texts):
    seen, want = set(), {}
    for i in sorted(texts):
        data = texts[i].encode()
        strings = [data[j:j + 50] for j in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for j, s in enumerate(strings):
            if s in seen:
                gone[j:j + 50] = True
        seen.update(strings)
        want[i] = (int(gone.sum()), np.frombuffer(data, np.uint8)[~gone].tobytes())
    got = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in repeated_passages.cut_repeated(docs).collect()}
    assert got == want


def test_empty_tables(spark, docs):
    none = docs.where("doc_id is null")
    index = line_index.build_index(none)
    model = languages.fit_languages(none)
    calm = toxicity.fit_toxicity(none.selectExpr("text", "1 as toxic"))
    for found in (packing.pack_documents(none, word_file()), token_files.token_file_index(none, word_file()),
                  sketches.compare_with_edits(none), languages.document_languages(none, model), search.search(none, none.selectExpr("doc_id as query_id", "text")),
                  mixing.mix_sources(none), toxicity.score_toxicity(none, calm), near_duplicates.near_duplicate_groups(none),
                  line_index.drop_repeated_lines(none, index), repeated_passages.cut_repeated(none)):
        assert found.count() == 0


def test_search_leaves_out_all_rows_of_the_querys_own_id(spark):
    docs = spark.createDataFrame([(7, "red fox")] * 4 + [(8, "red dog"), (9, "fox"), (10, "cat")], "doc_id long, text string")
    found = search.search(docs, docs.where("doc_id = 7").limit(1).withColumnRenamed("doc_id", "query_id"), k=3).collect()
    assert sorted(r.doc_id for r in found) == [8, 9]


def test_toxic_labels_may_come_from_a_table_of_their_own(spark):
    # made-up texts, in which "grumblo" stands for a toxic word
    docs = spark.createDataFrame([(i, f"w{i} {'grumblo' if i % 3 == 0 else 'calm'} w{i % 7}") for i in range(300)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "if(doc_id % 3 = 0, 1, 0) as toxic").where("doc_id % 10 <> 0")
    assert toxicity.fit_toxicity(docs, labels) == toxicity.fit_toxicity(docs.join(labels, "doc_id"))
