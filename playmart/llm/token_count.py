"""Token counts by byte-pair merging, without producing token ids.

A document's count is the number of its initial byte symbols minus the number
of merges. Merges never cross white space, so each distinct word is merged
once per worker and its count is reused.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.bpe import merge
from playmart.llm.pretokens import Pretokens, byte_symbols
from playmart.llm.workers import WordTable, kept, small_batches, split_words


class WordCounter:
    """Counts the tokens of words under a byte-level BPE ``tokenizers`` file."""

    def __init__(self, model_json: str) -> None:
        model = json.loads(model_json)["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(a, b): i for i, (a, b) in enumerate(pairs)}
        self.words = Pretokens(model_json, self.pieces, lambda ids: np.ones(len(ids), np.int32)).words

    def piece(self, piece: str) -> int:
        """Tokens of one pre-token: its byte symbols less its merges."""
        symbols = [*byte_symbols(piece)]
        symbols[-1] += self.suffix
        merges, _ = merge(symbols, lambda a, b: self.ranks.get((a, b)))
        return len(symbols) - merges

    def pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return np.fromiter(map(self.piece, pieces), np.int32, len(pieces)), np.ones(len(pieces), np.int64)


def count_tokens(docs: DataFrame, model_json: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 2048) -> DataFrame:
    """Tokens of every whole text, as the ``tokenizers`` library would give them.

    ``model_json`` is the content of a byte-level BPE tokenizer file whose
    pre-tokenizer drops white space. No begin, end or other special tokens are
    added; special strings inside a text count as the library's default has
    it. Returns ``(id, n_bytes, n_tokens, over_limit)``; a null or empty text
    has 0 bytes and 0 tokens. Other columns of ``docs`` are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = kept(("token count", hash(model_json)), lambda: WordTable(WordCounter(model_json).words))
        for batch in small_batches(batches):
            texts = batch.column(1).fill_null("")
            counts, ends = table.by_text(split_words(texts))
            tokens = np.diff(np.append(0, np.cumsum(counts, dtype=np.int64))[ends], prepend=0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(tokens)], ["id", "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    counted = docs.select(F.col(id_col), F.col(text_col)).mapInArrow(count, f"id {kind}, n_bytes bigint, n_tokens bigint")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
