"""Token counts, token files and pieces against the tokenizer libraries. All texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playmart.config import fresh_run_dir
from playmart.llm.bpe import merge
from playmart.llm.jobs import tokenizer_file
from playmart.llm.pieces import PieceTable, encode_pieces
from playmart.llm.token_count import count_tokens
from playmart.llm.token_files import read_documents, write_token_files
from playmart.llm.workers import WordTable

TEXTS = [
    None, "", " ", "the", "it's 123 I'LL go", "a<|endoftext|>b <|startoftext|>", "İstanbul ẞ ΟΔΟΣ é ́a", "\x1c\x1d a\xa0c\x00",
    "日本語 👩‍👩‍👧\n\n\tx", "a" * 3000, "  two   spaces ▁ here ", "<s></s><unk><0x0A>", "####### ###!", "word " * 20_000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string").repartition(3)


@pytest.fixture(scope="module")
def word_model():
    return tokenizer_file("word_bpe_49k.json").read_text()


def library_ids(word_model):
    return [e.ids for e in Tokenizer.from_str(word_model).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


def test_merge_takes_lowest_rank_first_and_leftmost_among_equals():
    ranks = {("a", "a"): 1, ("aa", "b"): 0}
    assert merge("aaab", lambda a, b: ranks.get((a, b))) == (1, ["aa", "a", "b"])
    assert merge("", lambda a, b: 0) == (0, [])


def test_counts_equal_the_library(docs, word_model):
    found = {r["doc_id"]: r for r in count_tokens(docs, word_model).collect()}
    for i, ids in enumerate(library_ids(word_model)):
        assert (found[i]["n_tokens"], found[i]["n_bytes"], found[i]["over_limit"]) == (len(ids), len((TEXTS[i] or "").encode()), len(ids) > 2048)
    assert count_tokens(docs.where("doc_id < 0"), word_model).count() == 0


def test_token_files_hold_the_library_ids_in_document_order(spark, docs, word_model):
    folder = fresh_run_dir(spark, "tokens")
    assert write_token_files(docs, word_model, folder, end_id=2).agg(F.sum("n_docs")).first()[0] == len(TEXTS)
    start = 0
    for row, ids in zip(read_documents(spark, folder).orderBy("doc_id").collect(), library_ids(word_model), strict=True):
        crc = zlib.crc32(np.array([*ids, 2], "<u4").tobytes())
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids) + 1, crc)
        start += len(ids) + 1


def test_empty_table_gives_an_empty_token_store(spark, docs, word_model):
    folder = fresh_run_dir(spark, "tokens")
    write_token_files(docs.where("doc_id < 0"), word_model, folder, end_id=2)
    assert read_documents(spark, folder).count() == 0


def test_pieces_equal_the_library_both_ways(docs):
    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=os.fspath(path))
    for row in encode_pieces(docs, path.read_bytes()).collect():
        ids = library.encode(TEXTS[row["doc_id"]] or "")
        assert row["ids"] == ids
        assert row["decoded"] == library.decode(ids)


def test_piece_table_on_random_texts():
    path = tokenizer_file("piece_bpe_32k.model")
    table, library = PieceTable(path.read_bytes()), sentencepiece.SentencePieceProcessor(model_file=os.fspath(path))
    rng = random.Random(3)
    for _ in range(500):
        text = "".join(rng.choice("aeintth  ▁é.日") for _ in range(rng.randint(1, 30)))
        ids = table.unit("▁" + text.replace(" ", "▁"))
        if not ids or "▁▁" in "▁" + text.replace(" ", "▁"):
            continue  # runs of spaces are cut before they come here
        assert ids == library.encode(text)
        assert table.decoded(np.array(ids), np.array([len(ids)])).to_pylist() == [library.decode(ids)]


def test_word_table_forgets_words_out_of_use_and_keeps_results_right():
    asked = []

    def letters(words):
        asked.extend(words)
        return np.frombuffer(b"".join(words), np.uint8), np.array([len(w) for w in words], np.int64)

    table = WordTable(letters, limit=200)
    for start in (*range(0, 60, 3), 0):
        texts = [[b"often", b""], [], [b"word%d" % (start + i) for i in range(5)] + [b"often"]]
        values, ends = table.by_text(pa.array(texts, pa.list_(pa.binary())))
        assert [values[a:b].tobytes() for a, b in zip([0, *ends], ends)] == [b"".join(t) for t in texts]
    assert asked.count(b"often") == 1  # in use all the time
    assert asked.count(b"word0") == 2
