"""Token ids of many texts with a public tokenizer file."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from struct import pack
from unicodedata import is_normalized

from tokenizers import Tokenizer

#: After so many new words (about 200 bytes each) an encoder forgets those not seen since the last time; it holds twice as many at most.
WORDS_KEPT = 800_000
WORDS_HELD = 200_000
#: Byte-level vocabularies spell a byte as the character of that number or, if that doesn't print, as 256, 257, ...
_HIDDEN = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(_HIDDEN)}
#: ``str.split`` takes these for white space, tokenizers don't.
SEPARATORS = "\x1c\x1d\x1e\x1f"


class WordEncoder:
    """Encodes texts word by word, each different word once.

    For tokenizers that drop white space and never join across it, as
    ``word_bpe_49k.json`` does: there a text's ids are the ids of its
    words in a row.  Ids come as little-endian unsigned 32-bit bytes.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.marks = {mark: pack("<I", *self.tokenizer.encode(mark, add_special_tokens=False).ids) for mark in ".,;:"}

    def encode(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """Each text's ids; a null text has none.  Holds the words of a few texts at a time."""
        held: list[list[str]] = []
        size = 0
        for text in texts:
            held.append(_words(text or ""))
            size += len(held[-1])
            if size > WORDS_HELD:
                yield from self._ids(held)
                held, size = [], 0
        yield from self._ids(held)

    def _ids(self, texts: list[list[str]]) -> list[bytes]:
        self._learn(set().union(*texts))
        get = self.known.__getitem__
        return [b"".join(map(get, words)) for words in texts]

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > WORDS_KEPT:
            self.older, self.known = self.known, {}
        known, older, split, others = self.known, self.older, self.tokenizer.model.tokenize, []
        for word in words.difference(known):
            ids = older.get(word)
            if ids is None:
                # A closing mark never joins the letters before it, and letters need no cleaning: the model alone does.
                mark = self.marks.get(word[-1:], b"")
                stem = (word[:-1] if mark else word).lower()
                if not stem.isalpha() or not stem.isascii() and ("Σ" in word or not is_normalized("NFC", stem)):
                    others.append(word)
                    continue
                ids = known.get(stem) or older.get(stem)
                if ids is None:
                    spelled = stem if stem.isascii() else stem.encode().decode("latin-1").translate(BYTE_LETTERS)
                    found = [token.id for token in split(spelled)]
                    ids = known[stem] = pack(f"<{len(found)}I", *found)
                ids += mark
            known[word] = ids
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            known[word] = pack(f"<{len(found.ids)}I", *found.ids)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The process's encoder for a tokenizer file: tasks that follow each other share the words it knows."""
    return WordEncoder(path)


def _words(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ") if any(mark in text for mark in SEPARATORS) else text.split()
