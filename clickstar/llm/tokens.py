"""Token ids of whole texts, with a bounded memory of words already tokenised."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

#: Words remembered by one Python worker before it starts afresh.
REMEMBERED_WORDS = 600_000

#: Characters at which Python splits words but tokenizers do not.
_NOT_SPACE = "\x1c\x1d\x1e\x1f"

_ASCII = [chr(c) for c in range(0x21, 0x7F)]
#: Text that shows whether a tokenizer can go word by word: case, white space, marks, digits and other scripts.
_PROBE = "Hello World,  hello world! It's\nABC abc\t12 345 Ärger ärger 日本 (end)."


def _byte_characters() -> list[str]:
    """The character that byte-level vocabularies write for each byte: itself if visible, else one from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in visible else next(others)) for b in range(256)]


def tokenizer_json(path: str | None = None) -> str:
    """The content of a tokenizer file, to send to workers that may not have the file.

    The default is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


class WordTokenizer:
    """Tokenises texts word by word; words end at white space.

    This equals tokenising the whole text when the tokenizer drops white space and no token spans it. A probe tells;
    with tokenizers that keep white space, texts are tokenised whole. Each word goes through the tokenizer's own normaliser, splitter and model once and is then remembered. The names
    of special tokens in a text are ordinary text.
    """

    _shared: dict[str, "WordTokenizer"] = {}

    def __init__(self, content: str):
        tokenizer = Tokenizer.from_str(content)
        tokenizer.encode_special_tokens = True
        self._whole = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        self._normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self._normalise_ascii = str.lower if all(self._normalise(c) == c.lower() for c in _ASCII) else self._normalise
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str if tokenizer.pre_tokenizer else lambda text: [(text, None)]
        self._model = tokenizer.model
        self._characters = dict(enumerate(_byte_characters()))
        self._letters_stay_whole = [p for p, _ in self._split("aßé")] == [self._spelled("aßé")]
        self.dtype = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._words: dict[str, bytes] = {}
        self._pieces: dict[str, bytes] = {}
        self._word_by_word = True
        self._word_by_word = self.ids(_PROBE) == np.array(self._whole(_PROBE), dtype=self.dtype).tobytes()

    @classmethod
    def shared(cls, content: str) -> "WordTokenizer":
        """One tokenizer per Python worker, so that later tasks find its words."""
        if content not in cls._shared:
            cls._shared = {content: cls(content)}
        return cls._shared[content]

    def ids(self, text: str | None) -> bytes:
        """The ids as little-endian integers of ``dtype``."""
        text = text or ""
        if not self._word_by_word or any(c in text for c in _NOT_SPACE):
            return np.array(self._whole(text), dtype=self.dtype).tobytes()
        words, known = text.split(), self._words
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            for w in words:
                if w not in known:
                    known[w] = self._word(w)
            return b"".join([known[w] for w in words])

    def _spelled(self, letters: str) -> str:
        return letters if letters.isascii() else letters.encode().decode("latin-1").translate(self._characters)

    def _word(self, word: str) -> bytes:
        word = self._normalise_ascii(word) if word.isascii() else self._normalise(word)
        letters = word.rstrip(",.;:!?")
        if self._letters_stay_whole and letters.isalpha():
            mark = word[len(letters) :]
            return self._piece(self._spelled(letters)) + (self._piece(mark) if mark else b"")
        return b"".join([self._piece(piece) for piece, _ in self._split(word)])

    def _piece(self, piece: str) -> bytes:
        ids = self._pieces.get(piece)
        if ids is None:
            if len(self._pieces) > REMEMBERED_WORDS:
                self._pieces.clear()
            ids = self._pieces[piece] = np.array([t.id for t in self._model.tokenize(piece)], dtype=self.dtype).tobytes()
        return ids
