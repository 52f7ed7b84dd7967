"""Exact SentencePiece BPE encoding from a table of last tokens, and decoding.

Every prefix of a text has exactly one last token: the one that is compatible
with the last token of the prefix before it. Two tokens are compatible when
merging their joined text gives back just these two. So one pass stores each
prefix's last token, found among the vocabulary entries that end there, and
the ids are read off backwards from the end of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, batched, chain, compress, groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from playmart.llm.bpe import merge
from playmart.llm.workers import WordTable, gather, kept, small_batches, utf8_texts

SPACE = "\u2581"
NORMAL, BYTE = 1, 6  # piece types in the model file
START = -2  # stands for the last token of the empty prefix
UNITS = re.compile(rb"\n| *[^ \n]+| +")  # no piece reaches across these


class PieceTable:
    """Encodes and decodes with a SentencePiece BPE model that has byte fallback.

    The model must keep the text as it is (identity normalizer, all white
    space kept, a dummy space put in front) and its pieces must hold spaces
    only at their start; other models raise ``ValueError``.
    """

    def __init__(self, model: bytes) -> None:
        proto = model_pb2.ModelProto()
        proto.ParseFromString(model)
        norm = proto.normalizer_spec
        normal = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        if (
            proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback or norm.precompiled_charsmap
            or not norm.add_dummy_prefix or norm.remove_extra_whitespaces or {p.type for p in proto.pieces} - {1, 2, 3, 6}
            or any(SPACE in p.lstrip(SPACE) or "\n" in p for p in normal)
        ):
            raise ValueError("only byte-fallback BPE models with an identity normalizer and leading spaces are supported")
        self.ids = normal
        self.characters = frozenset(p for p in normal if len(p) == 1)
        self.pieces = [p.piece for p in proto.pieces]
        surfaces = [p.piece.replace(SPACE, " ").encode() if p.type == NORMAL else b"" for p in proto.pieces]
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        for byte, i in self.bytes.items():
            surfaces[i] = bytes([byte])
        self.surfaces = np.frombuffer(b"".join(surfaces), np.uint8), np.array([len(t) for t in surfaces])
        self.order = {p.piece: -p.score for p in proto.pieces if p.type == NORMAL}
        self.matches = ahocorasick.Automaton()
        for piece, i in normal.items():
            if self.merged(piece) == [piece]:  # pieces that merging never builds are no last tokens
                self.matches.add_word(piece, (len(piece), i))
        self.matches.make_automaton()
        self.known_pairs: dict[int, bool] = {}

    def merged(self, text: str) -> list[str]:
        return merge(text, lambda a, b: self.order.get(a + b))[1]

    def compatible(self, left: int, right: int) -> bool:
        a, b = self.pieces[left], self.pieces[right]
        return self.merged(a + b) == [a, b]

    def runs(self, texts: list[str]) -> list[list[int]]:
        """Ids of each run of characters that are all in the vocabulary."""
        joined = "".join(["\n" + t for t in texts])  # no piece holds a line feed
        last, size = [-1] * (len(joined) + 1), [0] * (len(joined) + 1)
        starts = list(accumulate((len(t) + 1 for t in texts), initial=1))[:-1]
        for start in starts:
            last[start] = START
        if len(self.known_pairs) > 400_000:
            self.known_pairs.clear()
        known, n = self.known_pairs, len(self.pieces)
        for end, (length, token) in self.matches.iter(joined):
            end += 1
            if size[end]:
                continue
            left = last[end - length]
            if left < 0:
                if left != START:
                    continue
            else:
                pair = left * n + token
                fits = known.get(pair)
                if fits is None:
                    fits = known[pair] = self.compatible(left, token)
                if not fits:
                    continue
            last[end], size[end] = token, length
        results = []
        for start, text in zip(starts, texts):
            found, end = [], start + len(text)
            while end > start:
                found.append(last[end])
                end -= size[end]
            results.append(found[::-1])
        return results

    def unit(self, text: str) -> list[int]:
        """Ids of a text that starts or ends where no piece can reach across."""
        if text.startswith(SPACE * 2):  # pieces of several spaces share one score, so their merge order decides
            return [i for p in self.merged(text) for i in ([self.ids[p]] if p in self.ids else self.fallback(p))]
        found = []
        for known, run in groupby(text, self.ids.__contains__):
            found += self.runs(["".join(run)])[0] if known else [i for c in run for i in self.fallback(c)]
        return found

    def fallback(self, char: str) -> list[int]:
        return [self.bytes[b] for b in char.encode()]

    def units(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of units, one unit after another, and how many each has."""
        found = []
        for some in batched((u.decode().replace(" ", SPACE) for u in units), 2_000):
            plain = [not u.startswith(SPACE * 2) and self.characters.issuperset(u) for u in some]
            runs = iter(self.runs(list(compress(some, plain))))
            found += [next(runs) if p else self.unit(u) for u, p in zip(some, plain)]
        return np.fromiter(chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64, len(found))

    def decoded(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The text that each run of ``ids`` stands for, less the dummy space; ``ends`` is where each run ends."""
        data, sizes = gather(*self.surfaces, ids)
        cuts = np.append(0, np.append(0, np.cumsum(sizes))[ends])
        filled = cuts[1:] > cuts[:-1]
        offsets = np.append(0, np.cumsum(np.diff(cuts) - filled))
        if offsets[-1] >= 1 << 31:
            raise ValueError("the texts of one batch are too long")
        data = np.delete(data, cuts[:-1][filled])
        return pa.Array.from_buffers(pa.string(), len(ends), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Encode every whole text and decode it again.

    ``model`` is the content of a SentencePiece BPE model file. Returns
    ``(id, *keep, ids, decoded)``: the ids the library would give, without begin and
    end ids, and the text they decode to. A null or empty text has no ids and
    decodes to the empty text. ``keep`` names columns to pass on.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, words = kept(("pieces", hash(model)), lambda: ((t := PieceTable(model)), WordTable(t.units)))
        for batch in small_batches(batches):
            units = [UNITS.findall(b" " + t.replace(SPACE.encode(), b" ")) if t else [] for t in utf8_texts(batch.column("_text"))]
            flat, ends = words.by_text(pa.array(units, pa.list_(pa.binary())))
            ids = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(flat))
            yield batch.drop_columns("_text").append_column("ids", ids).append_column("decoded", table.decoded(flat, ends))

    rows = docs.select(id_col, *keep, F.col(text_col).alias("_text"))
    return rows.mapInArrow(encode, rows.drop("_text").withColumns({"ids": F.array().cast("array<int>"), "decoded": F.lit("")}).schema)
