"""Token ids of whole texts, with a cache of words.

The tokenizer treats every word between ASCII white space on its own, and a
run of plain punctuation after a letter or digit as a token group of its own.
Words repeat, so each worker encodes a word once and joins the cached ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np

#: Cached words per worker; beyond it the cache starts anew.
CACHE_WORDS = 1_000_000
#: Words looked up at a time, so that memory stays bounded for any text.
PIECE = 1 << 20

_PUNCTUATION = b".,;:!?#$%&*|"
#: Letters that stay one letter each in lower case: Latin, Cyrillic, kana, Han and Hangul.
_LETTERS = re.compile("[a-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u0148\u014a-\u017e\u0400-\u0481\u3041-\u3094\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3]+")
_loaded: dict[str, WordEncoder] = {}


class WordEncoder:
    """Encodes texts with the tokenizer file at ``path``."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        # Words of letters alone need no splitting; the same merges encode many of
        # them as one text, in which every word's last token is a word end.
        self.ascii_letters = Tokenizer(self.tokenizer.model)
        self.ascii_letters.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary, mark = self.tokenizer.get_vocab(), self.tokenizer.model.end_of_word_suffix
        self.is_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_end[[i for token, i in vocabulary.items() if token.endswith(mark)]] = True
        self.cache: dict[bytes, bytes] = {}

    def _learn(self, words: set[bytes]) -> None:
        """Put the ids of ``words`` in the cache, as little-endian 32-bit integers."""
        plain = {w for w in words if w.isalpha()}
        letters, other, cut = set(), set(), []
        for w in words - plain:
            # A mark is only cut off where it can't join the characters before it.
            core = w.rstrip(_PUNCTUATION)
            if core and core != w and (core[-1:].isalnum() or core[-1] > 127) and not _ends_in_symbol(core):
                cut.append((w, core, w[len(core) :]))
                other.add(cut[-1][2])
            else:
                core = w
            if core.isalpha():
                plain.add(core)
            elif _LETTERS.fullmatch(core.decode("utf-8")):
                letters.add(core)
            else:
                other.add(core)
        for tokenizer, group in ((self.ascii_letters, plain), (self.letters, letters)):
            new = list(group.difference(self.cache))
            for at in range(0, len(new), 10_000):
                part = new[at : at + 10_000]
                found = tokenizer.encode_batch_fast([b" ".join(part).decode("utf-8")], add_special_tokens=False)[0]
                ids = np.array(found.ids, "<u4")
                self._keep(part, ids, np.flatnonzero(self.is_end[ids]) + 1)
        new = list(other.difference(self.cache))
        for at in range(0, len(new), 50_000):
            part = new[at : at + 50_000]
            found = self.tokenizer.encode([w.decode("utf-8") for w in part], is_pretokenized=True, add_special_tokens=False)
            self._keep(part, np.array(found.ids, "<u4"), np.searchsorted(np.array(found.word_ids, np.int64), np.arange(1, len(part) + 1)))
        for w, core, tail in cut:
            self.cache[w] = self.cache[core] + self.cache[tail]

    def _keep(self, words: list[bytes], ids: np.ndarray, ends: np.ndarray) -> None:
        """Remember ``words``, whose ids lie one after the other up to ``ends``."""
        raw, ends = ids.tobytes(), (ends * 4).tolist()
        self.cache.update(zip(words, map(raw.__getitem__, map(slice, [0, *ends], ends))))

    def _ids(self, split: list[list[bytes]]) -> list[bytes]:
        """Ids of each list of words; new words are encoded in one go."""
        if len(self.cache) > CACHE_WORDS:
            self.cache.clear()
        new = set().union(*split).difference(self.cache)
        if new:
            self._learn(new)
        return [b"".join(map(self.cache.__getitem__, words)) for words in split]

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each whole text as little-endian unsigned 32-bit integers."""
        split, n = [], 0
        for text in texts:
            words = (text or "").encode("utf-8", "replace").lower().split()
            if n + len(words) > PIECE:
                yield from self._ids(split)
                split, n = [], 0
            if len(words) > PIECE:
                yield b"".join(self._ids([words[at : at + PIECE]])[0] for at in range(0, len(words), PIECE))
            else:
                split.append(words)
                n += len(words)
        yield from self._ids(split)


def _ends_in_symbol(word: bytes) -> bool:
    """Whether the last character, in lower case, is neither a letter nor a digit."""
    if word[-1] < 128:
        return False
    return not re.search(r"[^\W_]$", word[-4:].decode("utf-8", "ignore").lower())


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file."""
    if path not in _loaded:
        _loaded[path] = WordEncoder(path)
    return _loaded[path]
