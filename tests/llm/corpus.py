"""Small made-up documents with the odd cases that the corpus operators must stand."""

import os
import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string, link string, bucket int"


def word_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents(n=120, seed=7):
    """Rows of random words: copies, near copies, shared passages, nulls, empty and long texts, clashing columns."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefghijklmnopqrst") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    prose = lambda k: " ".join(rng.choice(words) + rng.choice(["", "", "", ",", ".", "\n"]) for _ in range(k))
    passage, line = prose(30), "Every third document holds this line"
    texts = [None, "", "   \n\t", "one", "Éa ΣΑΣ it's 12% of 日本語 text", "x" * 3000, prose(6000)]
    while len(texts) < n:
        kind = len(texts) % 6
        if kind == 0:
            texts.append(texts[-2])
        elif kind == 1:
            part = (texts[-4] or "a b").split(" ")
            part[rng.randrange(len(part))] = "changed"
            texts.append(" ".join(part))
        elif kind == 2:
            texts.append(f"{prose(20)} {passage} {prose(10)}")
        else:
            texts.append(prose(rng.randint(1, 150)) + ("\n" + line.upper() if kind == 3 else "\n  " + line))
    return [(i * 3 % 997, text, "en" if i % 5 else None, f"s{i % 4}" if i % 9 else None, len(text or ""), "s", "l", 1)
            for i, text in enumerate(texts)]


def table(spark, rows=None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA).repartition(3)
