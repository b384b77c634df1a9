"""Token ids of texts, with the ids of words that a task has met before kept at hand."""

from __future__ import annotations

from functools import lru_cache

from tokenizers import Tokenizer

# Words, and pieces of words, whose ids a Python worker remembers before it starts afresh.
WORDS_KEPT = 1_000_000
PIECES_KEPT = 300_000


class TextEncoder:
    """Encodes texts as little-endian 32-bit ids, exactly as the tokenizer does without special tokens.

    A tokenizer whose pieces hold no white space gives a text the ids of its words in turn, so
    only words that are new to the worker reach the tokenizer. Other tokenizers, and texts that
    hold the spelling of an added token, are encoded whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.normalize = normalizer.normalize_str if normalizer else str
        self.by_word = splitter is not None and [p for p, _ in splitter.pre_tokenize_str(self.normalize("a b"))] == ["a", "b"]
        self.lowers = self.normalize("AZ") == "az"
        # Words of ASCII letters are pieces as they are, and a full stop or comma after one is another.
        self.plain = self.by_word and [p for p, _ in splitter.pre_tokenize_str(self.normalize("abcxyz. abcxyz,"))] == ["abcxyz", ".", "abcxyz", ","]
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _packed(self, ids: list[int]) -> bytes:
        return b"".join(i.to_bytes(4, "little") for i in ids)

    def _pieces(self, text: str) -> bytes:
        found = []
        for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.normalize(text)):
            ids = self.pieces.get(piece)
            if ids is None:
                if len(self.pieces) >= PIECES_KEPT:
                    self.pieces.clear()
                ids = self.pieces[piece] = self._packed([t.id for t in self.tokenizer.model.tokenize(piece)])
            found.append(ids)
        return b"".join(found)

    def _word(self, word: bytes) -> bytes:
        if self.plain and word.isalpha() and word.islower():
            ids = self._packed([t.id for t in self.tokenizer.model.tokenize(word.decode())])
        elif self.plain and word[:-1].isalpha() and word[-1:] in b".,":
            ids = b"".join([self.words.get(part) or self._word(part) for part in (word[:-1], word[-1:])])
        else:
            ids = self._pieces(word.decode())
        if len(self.words) >= WORDS_KEPT:
            self.words.clear()
        self.words[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """The packed ids of a UTF-8 text."""
        if not self.by_word or any(a in text for a in self.added):
            return self._packed(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids)
        known = self.words.get
        return b"".join([known(w) or self._word(w) for w in (text.lower() if self.lowers else text).split()])


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, read once."""
    return TextEncoder(path)
