"""Per-word values of a ``tokenizers`` model, worked out from its pre-tokens."""

from __future__ import annotations

import json
from collections.abc import Callable
from itertools import chain
from unicodedata import normalize

import numpy as np
import regex
from tokenizers import Tokenizer

from playmart.llm.workers import gather

#: The characters that stand for bytes in byte-level vocabularies: printable Latin-1 bytes are themselves, the others follow from 256 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARS = {b: b for b in _PRINTABLE} | {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - _PRINTABLE))}


def byte_symbols(piece: str) -> str:
    """A pre-token as byte-level symbols, one character for each UTF-8 byte."""
    return piece.encode().decode("latin-1").translate(BYTE_CHARS)


class Pretokens:
    """Splits words the way a tokenizer file says, and looks up each pre-token.

    The file must normalize by NFC, single spaces and lower case, and split by
    a pattern that leaves white space out; others raise ``ValueError``.
    ``of_pieces`` gives the values of different pre-tokens, one after another,
    and how many each has. ``of_ids`` gives the values of a text from its ids;
    it is used for the rare words that hold one of the file's special strings.
    """

    def __init__(self, model_json: str, of_pieces: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], of_ids: Callable[[list[int]], np.ndarray]) -> None:
        spec = json.loads(model_json)
        steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
        split = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        if steps != ["NFC", "Replace", "Lowercase"] or split.get("behavior") != "Removed" or not split.get("invert"):
            raise ValueError("only lower-casing tokenizers that drop white space are supported")
        self.find = regex.compile(split["pattern"]["Regex"]).findall
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.of_pieces = of_pieces
        tokenizer = Tokenizer.from_str(model_json)
        self.of_text = lambda text: of_ids(tokenizer.encode(text, add_special_tokens=False).ids)

    def words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The values of the words' pre-tokens, one word after another, and how many each word has."""
        joined = b" ".join(words).decode()
        if any(s in joined for s in self.special):
            if len(words) == 1:
                values = self.of_text(joined)
                return values, np.array([len(values)])
            half = len(words) // 2
            return tuple(map(np.concatenate, zip(self.words(words[:half]), self.words(words[half:]))))
        # Lower-casing goes character by character, so a last sigma is like any other.
        parts = normalize("NFC", joined).replace("Σ", "σ").lower().split(" ")[: len(words)]
        found = list(map(self.find, parts))
        rows = {p: i for i, p in enumerate(dict.fromkeys(chain.from_iterable(found)))}
        values, sizes = gather(*self.of_pieces(list(rows)), np.fromiter(map(rows.__getitem__, chain.from_iterable(found)), np.int64))
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        return values, np.diff(np.append(0, np.cumsum(sizes))[ends], prepend=0)
