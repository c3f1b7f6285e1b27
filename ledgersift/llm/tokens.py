"""Encode full texts as packed token ids, with a per-word cache to avoid repeated tokenization."""

from __future__ import annotations

import re
import struct
from collections.abc import Sequence

from tokenizers import Tokenizer

_WORD_CACHE_SIZE = 1_000_000
_MAX_CACHED_WORD_LENGTH = 48

# Latin-1 letters, which are unchanged by Unicode normalization, and the punctuation that may follow a word.
_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x41, 0x7B), *range(0xC0, 0x100)]))
)
_PUNCTUATION = '!"#$%&()*+,-./:;=?@[]^_{}~'
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([{re.escape(_PUNCTUATION)}]*)")

# Byte-level vocabularies represent non-printable bytes as characters starting at U+0100.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_SYMBOLS = {byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)}

_PROBE_TEXT = f" It's 12\tThe  the\r\n{_LETTERS}{_PUNCTUATION} " + " ".join(
    f"Word{char}" for char in _PUNCTUATION + _LETTERS
)


class TextEncoder(dict):
    """Encodes text with a `tokenizers` model, packing the ids as little-endian integers of `width` bytes.

    If a probe text shows that the tokenizer is case-insensitive and handles each word independently, the
    encoder caches token ids per word and passes plain words directly to the tokenizer's model.
    Otherwise it tokenizes each text in full. Both paths produce the same ids.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._split_word = self._tokenizer.model.tokenize
        self.width, self._code = (
            (2, "H") if self._tokenizer.get_vocab_size() <= 1 << 16 else (4, "I")
        )
        self._is_wordwise = self._by_words(_PROBE_TEXT.encode()) == self._whole(
            _PROBE_TEXT
        )

    def pack(self, ids: Sequence[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self._code}", *ids)

    def encode(self, text: bytes) -> bytes:
        return (
            self._by_words(text)
            if self._is_wordwise
            else self._whole(text.decode(errors="replace"))
        )

    def _whole(self, text: str) -> bytes:
        return self.pack(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _by_words(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        plain_match = _PLAIN_WORD_PATTERN.fullmatch(text)
        if not plain_match:
            ids = self._whole(text)
        elif (lowercase_word := plain_match[1].lower()) != text:
            ids = self[lowercase_word.encode()] + self[plain_match[2].encode()]
        else:
            symbols = (
                text
                if text.isascii()
                else word.decode("latin-1").translate(_BYTE_SYMBOLS)
            )
            ids = self.pack([token.id for token in self._split_word(symbols)])
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids
