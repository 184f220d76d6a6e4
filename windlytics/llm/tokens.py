"""Token ids of texts, with the words' ids remembered between texts."""

from __future__ import annotations

import os
import re
from array import array
from string import punctuation

from tokenizers import Tokenizer

from windlytics.llm.tables import hold

# Where runs of white space can't be cut before their last character without changing tokens.
_LONG_SPACES = re.compile(r"\s\s(?:\s|\Z)")


def _byte_characters() -> dict[int, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return dict(zip(plain, plain, strict=True)) | {b: 256 + i for i, b in enumerate(others)}


class WordIds(dict):
    """Ids of text pieces as little-endian unsigned 32-bit bytes, encoded when first asked for.

    When full it starts anew, but still takes from the words held before what is asked for again.
    """

    MAX_WORDS = 1 << 17
    CHARACTERS = _byte_characters()

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.before: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.special = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.blank = self.spell(" ") if self.encode(" a") != self.encode("a") else ""
        self.letters = self.spelled_letters()

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def spell(self, text: str) -> str:
        """The text as the vocabulary writes its bytes."""
        return text.encode().decode("latin-1").translate(self.CHARACTERS)

    def spelled_letters(self) -> dict[str, str]:
        """How the vocabulary writes each Latin letter, if letters are normalised one by one."""
        normal = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        letters = {c: normal(c) for c in map(chr, range(0x250)) if c.isalpha()}
        if normal("".join(letters)) != "".join(letters.values()):
            return {}
        # A letter can lower to one with a mark of its own, which is not part of a word.
        return {c: self.spell(n) for c, n in letters.items() if n.isalpha()}

    def __missing__(self, piece: str) -> bytes:
        ids = self.before.get(piece)
        if ids is None:
            stem = piece.rstrip(punctuation)
            try:
                word = "".join(map(self.letters.__getitem__, stem.removeprefix(" ")))
            except KeyError:
                word = ""
            if word:  # one run of merges, without the set-up of a text
                ids = array("I", [t.id for t in self.merge(self.blank + word if stem[0] == " " else word)]).tobytes()
                if len(stem) < len(piece):
                    ids += self[piece[len(stem):]]
            else:
                ids = self.encode(piece)
        if len(self) >= self.MAX_WORDS:
            self.before = dict(self)
            self.clear()
        self[piece] = ids
        return ids


def text_ids(text: str | None, path: str) -> bytes:
    """The ids of a whole text, equal to encoding it at once; empty for a null one.

    For byte-level and word-end BPE, whose tokens never span the start of a blank, so pieces
    cut there can be encoded apart. Texts with longer runs of white space or the name of a special
    token, which becomes that token, are encoded whole.
    """
    if not text:
        return b""
    words = hold("tokens", WordIds, path)
    if "\0" in text or _LONG_SPACES.search(text) or any(map(text.lower().__contains__, words.special)):
        return words.encode(text)
    pieces = text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")
    return b"".join([words[p] for p in pieces if p])
