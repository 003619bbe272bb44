"""Token ids of whole texts, for tokenizers that encode each word by itself."""

from __future__ import annotations

import functools
import os
import re
import struct

import numpy as np

IDS = np.dtype("<u4")

# Printable ASCII without the apostrophe, which may join the letters after it, and lower-case letters of Latin-1.
_PLAIN = re.compile("[!-&(-~\u00df-\u00f6\u00f8-\u00ff]+")
_RUNS = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]+|[^a-z\u00df-\u00f6\u00f8-\u00ff]+")
# Byte-level models write each byte as a visible sign: those that have none in Latin-1 get one from U+0100 on.
_SIGNS = {byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])}


def default_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Words(dict):
    """Ids of lower-case words as bytes; a word is encoded when first asked for."""

    def __init__(self, tokenizer, remembered: int):
        self.tokenizer, self.model, self.remembered = tokenizer, tokenizer.model, remembered
        self.byte_level = self._letters("gr\u00f6\u00dfe") == self._whole("gr\u00f6\u00dfe")

    def __missing__(self, word: bytes) -> bytes:
        ids = self._encode(word)
        if len(word) <= 64:
            if len(self) >= self.remembered:
                self.clear()
            self[word] = ids
        return ids

    def _encode(self, word: bytes) -> bytes:
        text = word.decode()
        if _PLAIN.fullmatch(text) and "<|" not in text and (self.byte_level or text.isascii()):
            runs = _RUNS.findall(text)
            if len(runs) > 1:
                return b"".join([self[run.encode()] for run in runs])
            if text.isalpha():
                return self._letters(text)
        return self._whole(text)

    def _letters(self, text: str) -> bytes:
        signs = text if text.isascii() else text.encode().decode("latin-1").translate(_SIGNS)
        return _packed([t.id for t in self.model.tokenize(signs)])

    def _whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)


class WordEncoder:
    """Encodes texts word by word and remembers the words it has met.

    It gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``
    for tokenizers that ignore case, drop white space and split letters from
    other signs; the constructor refuses others. At most ``remembered`` words
    are kept in memory.
    """

    def __init__(self, path: str, remembered: int = 400_000):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.vocabulary_size = tokenizer.get_vocab_size()
        self._words = _Words(tokenizer, remembered)
        probe = "Some words, SPLIT\nat (every)  space; and re-joined."
        if self.encode(probe) != np.array(tokenizer.encode(probe, add_special_tokens=False).ids, IDS).tobytes():
            raise ValueError(f"{path} does not encode each word by itself")

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers; null counts as empty."""
        return b"".join(map(self._words.__getitem__, (text or "").encode().lower().split()))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per Python process and tokenizer file."""
    return WordEncoder(path)
