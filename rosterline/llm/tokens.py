"""Token ids of whole texts, encoded word by word with a bounded memory of words.

Natural text repeats its words, and the tokenizers used here never merge
across a space, so a text's ids are the ids of its words in a row.  A word of
plain letters is one piece for them, which their model takes by itself; that is
several times faster than to prepare each new word like a whole text.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterable

#: Words remembered per Python worker (about 200 bytes each); when full, the memory starts anew.
MAX_WORDS = 1_000_000
#: Different runs of signs behind words that are remembered besides.
MAX_ENDS = 10_000
#: Letters of plain words, and signs that may follow them; no apostrophe, which some tokenizers join to letters, and no part of a special token.
LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha())
SIGNS = "".join(c for c in string.punctuation if c not in "'<|>")


def read_tokenizer(file_name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), encoding="utf-8") as f:
        return f.read()


class Encoder:
    """Texts to little-endian unsigned 32-bit ids, equal to encoding each whole text at once."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.mark = next(((n, t.content) for n, t in self.tokenizer.get_added_tokens_decoder().items() if t.special), None)
        self.keeps_spaces = self._encode([" a"]) != self._encode(["a"])
        self.words: dict[str, bytes] = {}
        self.model = self.tokenizer.model
        self.letters = self._letters()
        self.leads = {" ": b"", "\n": self._encode(["\n"])[0]}
        self.ends = {"": b""}

    def _pieces(self, text: str) -> list[str]:
        """What the tokenizer's model gets to see of a text, piece by piece."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)] if self.tokenizer.pre_tokenizer else [text]

    def _letters(self) -> dict[int, str]:
        """What each of LETTERS becomes in a piece; empty if this tokenizer does not make one piece of a word and one of the signs behind it."""
        become = {ord(c): "".join(self._pieces(c)) for c in LETTERS}
        word, signs = LETTERS.translate(become), "".join(self._pieces(SIGNS))
        self.space = "".join(self._pieces(" a")).removesuffix("a")
        plain = self._pieces(f" {LETTERS}{SIGNS}") == [self.space + word, signs] and self._pieces(f"\n{LETTERS}")[-1] == word
        return become if plain and bool(self.space) == self.keeps_spaces else {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        import numpy as np

        if self.mark and not any(self.mark[1] in t for t in texts):
            # One call for many texts: the tokenizer cuts at a special token before anything else.
            ids = np.array(self.tokenizer.encode(self.mark[1].join(texts), add_special_tokens=False).ids, "<u4")
            cuts = [-1, *np.flatnonzero(ids == self.mark[0]).tolist(), len(ids)]
            data = ids.tobytes()
            return [data[4 * a + 4:4 * b] for a, b in zip(cuts, cuts[1:])]
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _split(self, text: str) -> list[str] | None:
        """Keys whose ids in a row are the text's, or None if its white space needs the whole text.

        A key is a word after a space, a line break with the word after it, or
        a space and the text's first word, which has no space before it.
        """
        if not self.keeps_spaces:
            return [w for w in text.replace("\n", " ").split(" ") if w]
        words = text.replace("\n", " \n").split(" ")
        if "" in words or "\n" in words or len(words) != len(text.split()):
            return None  # white space other than single spaces and line breaks between words
        words[0] = " " + words[0]
        return words

    def _surface(self, key: str) -> str:
        if not self.keeps_spaces or key[0] == "\n":
            return key
        return key[1:] if key[0] == " " else " " + key

    def _learn_plain(self, keys: list[str]) -> list[str]:
        """Remember the ids of words of LETTERS, with or without signs behind them; returns the other keys."""
        plain, others = frozenset(map(chr, self.letters)), []
        for key in keys:
            word, before, ids = key.rstrip(SIGNS), self.space, b""
            end = key[len(word):]
            if self.keeps_spaces and word and word[0] in self.leads:
                word, before, ids = word[1:], "", self.leads[word[0]]
            if not word or not plain.issuperset(word):
                others.append(key)
                continue
            if end not in self.ends:
                if len(self.ends) > MAX_ENDS:
                    self.ends = {"": b""}
                self.ends[end] = self._encode([end])[0]
            tokens = self.model.tokenize(before + word.translate(self.letters))
            self.words[key] = ids + b"".join([t.id.to_bytes(4, "little") for t in tokens]) + self.ends[end]
        return others

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text; null and empty texts have none."""
        if len(self.words) > MAX_WORDS:
            self.words = {}
        found, gaps, unseen = [], [], {}
        for i, text in enumerate(texts):
            words = self._split(text) if text else []
            ids = self._encode([text]) if words is None else list(map(self.words.get, words))
            if None in ids:
                gaps.append((i, [(k, words[k]) for k, x in enumerate(ids) if x is None]))
                unseen.update(dict.fromkeys(w for _, w in gaps[-1][1]))
            found.append(ids)
        unseen = self._learn_plain(list(unseen))
        for at in range(0, len(unseen), 5000):
            part = unseen[at:at + 5000]
            self.words.update(zip(part, self._encode([self._surface(w) for w in part]), strict=True))
        for i, missing in gaps:
            for k, word in missing:
                found[i][k] = self.words[word]
        return [b"".join(ids) for ids in found]


_ENCODERS: dict[int, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """The worker's encoder for a tokenizer definition, built once per process."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(definition)
    return _ENCODERS[key]


def forget_words() -> None:
    """Free what this worker remembers from encoding; Spark reuses its workers for other steps."""
    _ENCODERS.clear()


def slices(batch, max_rows: int = 1000):
    """Cut an Arrow batch into smaller ones, so that what is derived from it stays small."""
    for at in range(0, batch.num_rows, max_rows):
        yield batch.slice(at, max_rows)
