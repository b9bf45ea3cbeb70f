"""Plain versions of corpus operators over a few documents, to compare with."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from xxhash import xxh64_intdigest

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    n = min(4, len(words))
    hashes = [xxh64_intdigest(" ".join(words[i:i + n]).encode(), 42) for i in range(len(words) - n + 1)] if n else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(ids, linked):
    """The smallest id reachable from each; ``linked`` tells if two positions are linked."""
    group = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if group[i] != group[j] and linked(i, j):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    named = lambda g: [ids[i] for i in range(len(ids)) if group[i] == g and ids[i] is not None]
    smallest = {g: min(named(g), default=None) for g in set(group)}
    return [smallest[g] for g in group]


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def resampled(documents, target):
    """``(doc_id, n_features, weight, score, rank)`` for (doc_id, text) pairs and target texts."""
    found = [(doc_id, *features(text)) for doc_id, text in documents]
    s, t = Counter(b for _, _, buckets in found for b in buckets), Counter(b for text in target for b in features(text)[1])
    total_s, total_t = sum(s.values()), sum(t.values())
    rows = []
    for doc_id, n_words, buckets in found:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (total_s + 10000) / ((s[b] + 1) * (total_t + 10000)))) for b in buckets)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, n_words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    fit = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(fit[:5 * len(fit) // 100])}
    return [(doc_id, n, weight, score, rank.get(doc_id)) for doc_id, _, n, weight, score in rows]


def divergence(documents, least_docs=10):
    """``(lang, source, part, item, value, rank)`` for (text, lang, source) rows."""
    texts = [(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)), lang or "", source or "") for text, lang, source in documents]
    rows = []
    for lang in {lang for _, lang, _ in texts}:
        docs = Counter(term for terms, of, _ in texts if of == lang for term in set(terms))
        kept = [term for term, n in docs.items() if n >= least_docs]
        sources = sorted({source for _, of, source in texts if of == lang})
        counts = {source: Counter(t for terms, of, at in texts if (of, at) == (lang, source) for t in terms) for source in sources}
        whole = sum(counts.values(), Counter())

        def shares(count):
            total = sum(count[term] for term in kept)
            return {term: 1 + 1000000000 * (count[term] + 2) // (total + 2 * len(kept)) for term in kept}

        f = lambda p, q: (p - q) ** 2 // (p + q)
        of_all, of_source = shares(whole), {source: shares(counts[source]) for source in sources}
        for source, p in of_source.items():
            pairs = [(sum(f(p[t], q[t]) for t in kept), other) for other, q in of_source.items() if other != source]
            terms = [(f(p[t], of_all[t]), t) for t in kept if counts[source][t] > 0 and p[t] > of_all[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, 10)):
                found.sort(key=lambda r: (-r[0], r[1].encode()))
                rows += [(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(found[:most])]
    return rows
