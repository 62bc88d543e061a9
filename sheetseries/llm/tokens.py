"""Tokenizer calls on whole texts, word by word."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: A single space between two other characters.  Byte-level splitting always starts a new piece there.
_GAP = re.compile(r" (?<=\S )(?=\S)")
#: ASCII marks without the apostrophe, which can begin a piece of letters.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: Byte-level models know bytes by printable characters: the others, in order, by those from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_NAMES = {byte: 256 + k for k, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_SPACE = chr(_BYTE_NAMES[ord(" ")])


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def load_vocabulary(path: str) -> tuple[str, int]:
    """A tokenizer file's content, to be sent to the tasks, and its number of ids."""
    with open(path, encoding="utf-8") as file:
        content = file.read()
    return content, Tokenizer.from_str(content).get_vocab_size(with_added_tokens=True)


class TextEncoder:
    """Gives a text's token ids as little-endian unsigned 32-bit integers.

    Byte-level tokenizers cut a text at every single space before merging, so the ids of a text
    are those of its words in a row.  Words recur, so each is encoded once and remembered, up
    to ``remember`` words.  Other tokenizers get the whole text, and so do texts that hold the name
    of an added token, which the tokenizer cuts out first.
    """

    def __init__(self, vocabulary: str, remember: int = 800_000) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        kind = self._tokenizer.pre_tokenizer
        self._by_word = isinstance(kind, pre_tokenizers.ByteLevel) and kind.use_regex \
            and not kind.add_prefix_space and self._tokenizer.normalizer is None
        self._words = _Words(self._encode, self._encode_letters, remember)
        self._model = self._tokenizer.model

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_letters(self, word: str) -> bytes:
        """A space and letters are one piece, so the model can have it at once."""
        piece = f"{_SPACE}{word}" if word.isascii() else f" {word}".encode().decode("latin-1").translate(_BYTE_NAMES)
        return b"".join([token.id.to_bytes(4, "little") for token in self._model.tokenize(piece)])

    def encode(self, text: str) -> bytes:
        if not self._by_word or any(name in text for name in self._added):
            return self._encode(text)
        first, *rest = _GAP.split(text)
        return self._encode(first) + b"".join(map(self._words.__getitem__, rest))


@functools.lru_cache(maxsize=1)
def shared_encoder(vocabulary: str) -> TextEncoder:
    """One encoder for all tasks of a Python process, so that they share the words it remembers."""
    return TextEncoder(vocabulary)


class _Words(dict):
    """Ids by word, without the space before it."""

    def __init__(self, encode: Callable[[str], bytes], encode_letters: Callable[[str], bytes], remember: int) -> None:
        super().__init__()
        self._encode, self._encode_letters, self._remember = encode, encode_letters, remember
        self._encode_marks = functools.lru_cache(10_000)(encode)

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(_MARKS)
        if word.isalpha():
            ids = self._encode_letters(word)
        elif stem != word and stem[-1:].isalpha():  # marks after a letter are always a piece of their own
            ids = self[stem] + self._encode_marks(word[len(stem):])
        else:
            ids = self._encode(" " + word)
        if len(word) <= 40:
            if len(self) >= self._remember:
                self.clear()
            self[word] = ids
        return ids
