"""Token ids as flat binary files that can be memory-mapped.

A token store is a folder of shards and a manifest table. A shard holds a
range of documents in ascending id order as three flat little-endian files:

* ``<shard>.ids``: the token ids of all its documents, one after another, each
  document closed by the end id, as unsigned 16- or 32-bit integers;
* ``<shard>.offsets``: 64-bit, the shard-relative end of each document;
* ``<shard>.docs``: 64-bit, the document ids.

A task writes its shard under a name of its own and reports it in the manifest
row it returns. Only shards named in the manifest belong to the store, so a
task that is run again after a lost executor leaves no double rows.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playmart.llm.pretokens import Pretokens, byte_symbols
from playmart.llm.workers import WordTable, kept, small_batches, split_words

SHARD_SCHEMA = "shard string, first_doc bigint, n_docs bigint, n_tokens bigint"
READ_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


class WordEncoder:
    """Encodes words with the ``tokenizers`` library; pre-tokens that several words share are encoded once."""

    def __init__(self, model_json: str, dtype: str) -> None:
        self.model = Tokenizer(Tokenizer.from_str(model_json).model)
        self.dtype = dtype
        self.words = Pretokens(model_json, self.pieces, lambda ids: np.array(ids, dtype)).words

    def pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = self.model.encode(list(map(byte_symbols, pieces)), is_pretokenized=True, add_special_tokens=False)
        return np.array(encoded.ids, self.dtype), np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(pieces))


def _filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _flat(uri: str, dtype: str) -> np.ndarray:
    """A flat file as an array: memory-mapped where the folder is mounted, else read."""
    store, path = _filesystem(uri)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r") if store.get_file_info(path).size else np.empty(0, dtype)
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read(), dtype)


def write_token_files(docs: DataFrame, model_json: str, folder: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and write a token store to the new folder ``folder``.

    Documents are range-partitioned by id, so shards follow one another in
    ascending id order and a hot source does not matter. A null or empty text
    is stored as the end id alone; rows without an id are not allowed.
    Repeated ids are stored as often as they come. ``folder`` must be
    reachable by all executors. Returns the manifest with each shard's
    ``base``, the number of ids in all shards before it.
    """
    largest = max(Tokenizer.from_str(model_json).get_vocab_size(with_added_tokens=True) - 1, end_id)
    dtype = "<u2" if largest < 1 << 16 else "<u4"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = kept(("token ids", hash(model_json), dtype), lambda: WordTable(WordEncoder(model_json, dtype).words))
        store, root = _filesystem(folder)
        shard = uuid.uuid4().hex
        doc_ids, ends, written = [], [], 0
        out = None
        for batch in small_batches(batches):
            doc_ids.append(batch.column(0).to_numpy())
            out = out or store.open_output_stream(f"{root}/{shard}.ids")
            ids, text_ends = table.by_text(split_words(batch.column(1)))
            out.write(np.insert(ids, text_ends, end_id).tobytes())
            ends.append(written + text_ends + np.arange(1, len(text_ends) + 1))
            written = int(ends[-1][-1])
        if out is None:
            return
        out.close()
        for suffix, values in (("docs", doc_ids), ("offsets", ends)):
            with store.open_output_stream(f"{root}/{shard}.{suffix}") as f:
                f.write(np.concatenate(values).astype("<i8").tobytes())
        yield pa.RecordBatch.from_pylist([{"shard": f"{folder}/{shard}", "first_doc": int(doc_ids[0][0]), "n_docs": sum(map(len, doc_ids)), "n_tokens": written}])

    spark = docs.sparkSession
    store, root = _filesystem(folder)
    store.create_dir(root, recursive=True)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).repartitionByRange(parts, id_col).sortWithinPartitions(id_col)
    ordered.mapInArrow(write, SHARD_SCHEMA).write.parquet(f"{folder}/manifest")
    spark.createDataFrame([(dtype,)], "dtype string").write.parquet(f"{folder}/format")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The shards of a store with their ``base``: a prefix sum over one row per shard."""
    before = Window.orderBy("first_doc", "shard").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/manifest").withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of a token store, from its files.

    Returns ``(doc_id, start, n_tokens, ids_crc32)``: the ids before it in
    the whole store, its own ids with the end id, and the CRC-32 of its ids as
    little-endian unsigned 32-bit integers.
    """
    dtype = spark.read.parquet(f"{folder}/format").first()["dtype"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            ids, ends, doc_ids = (_flat(f"{row['shard']}.{x}", t) for x, t in (("ids", dtype), ("offsets", "<i8"), ("docs", "<i8")))
            starts = np.concatenate([[0], ends[:-1]]).astype("i8")
            crcs = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids), pa.array(starts + row["base"]), pa.array(ends - starts), pa.array(crcs, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    shards = read_manifest(spark, folder).select("shard", "base")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return shards.repartition(parts, "shard").mapInArrow(read, READ_SCHEMA)
