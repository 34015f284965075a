"""Fast, exact token ids for vocabularies whose tokens never reach over white space."""

from __future__ import annotations

import json
import struct
from functools import lru_cache

import regex

# A byte-level vocabulary writes each byte as one letter: printable ones as they are, the others as
# the letters from U+0100 on, in order.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {byte: 0x100 + i for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}

# Latin letters and signs: they have only one spelling in Unicode, and lower case needs no context.
PLAIN = "!-~¡-ɏ"


class WordTokens(dict):
    """From word to its token ids, as 32-bit little-endian numbers in one bytes value.

    A text's ids are those of its words one after the other, because the vocabulary drops white space
    and splits there. Most words of a text have been seen before, which saves most of the work. Plain
    words go straight to the merge rules; all others, and those that may hold a special token, through
    the whole tokenizer. Beyond `most_words` words the memory starts afresh.
    """

    def __init__(self, vocabulary: str, most_words: int = 1_000_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.merged = self.tokenizer.model.tokenize
        self.most_words = most_words
        settings = json.loads(vocabulary)
        self.pieces = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        special = regex.escape("".join({token["content"][0] for token in settings["added_tokens"]}))
        self.plain = regex.compile(f"[{PLAIN}--[{special}]]+" if special else f"[{PLAIN}]+", regex.V1).fullmatch

    def __missing__(self, word: str) -> bytes:
        if not self.plain(word):
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            found = struct.pack(f"<{len(ids)}I", *ids)
        elif (pieces := self.pieces(word.lower())) == [word]:
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)
            ids = [token.id for token in self.merged(letters)]
            found = struct.pack(f"<{len(ids)}I", *ids)
        else:  # capitals, or signs next to letters
            found = b"".join([self[piece] for piece in pieces])
        if len(self) >= self.most_words:
            self.clear()
        self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_tokens(vocabulary: str) -> WordTokens:
    """The word memory of a vocabulary file's content, kept as long as the Python worker lives."""
    return WordTokens(vocabulary)
