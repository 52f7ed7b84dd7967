"""Ranked lexical search over an index with block maxima.

The index cuts the documents into shards. For every term, a shard lists the
documents that hold it in blocks of 128, compressed, each with the most that
the term adds to a document's score there. A search scores one shard at a time
and keeps its best documents for each query:

* Terms are taken in descending order of the most they can add. Once the rest
  together can't lift a new document into the best ``k``, their lists are no
  longer essential: they only add to documents found before.
* In such lists, a document is given up when even its block's maximum leaves it
  below the best ``k``, and blocks without a document left stay compressed.

The shards' best documents are merged at the end. Scores are whole numbers, so
they are the same however the documents are dealt out.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from playmart.config import shared_dir
from playmart.llm.workers import small_batches

BLOCK = 128
SHARD = 4_000  # documents
QUERIES = 1_000  # searched at once
INDEX_SCHEMA = "shard bigint, term binary, n int, first int, top bigint, postings binary"
FOUND_SCHEMA = "query {}, doc_id bigint, score bigint"
#: Terms are runs of ASCII letters and digits and of all other characters outside ASCII; A-Z are lower-cased.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def term_lists(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The terms of all texts, and the number of the text that each is from; a null text has none."""
    texts = texts.fill_null("").cast(pa.string())
    _, offsets, data = texts.buffers()
    plain = pa.py_buffer((data.to_pybytes() if data else b"").translate(TERM_BYTES))
    lists = pc.ascii_split_whitespace(pa.Array.from_buffers(pa.string(), len(texts), [None, offsets, plain], offset=texts.offset))
    terms = lists.flatten().cast(pa.binary())
    filled = pc.greater(pc.binary_length(terms), 0)
    text = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy())
    return text[filled.to_numpy(zero_copy_only=False)], terms.filter(filled)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers as bytes with seven bits each, and the number of bytes of each."""
    size = np.ones(len(values), np.int64)
    for bits in range(7, 63, 7):
        size += values >> bits > 0
    ends = np.cumsum(size)
    data = np.empty(ends[-1] if len(ends) else 0, np.uint8)
    for i in range(int(size.max(initial=0))):
        more = size > i
        data[(ends - size)[more] + i] = values[more] >> 7 * i & 127 | (size[more] > i + 1) * 128
    return data, size


def unpack(data: bytes) -> np.ndarray:
    """The numbers that ``pack`` turned into ``data``."""
    found = np.frombuffer(data, np.uint8).astype(np.int64)
    starts = np.append(True, found[:-1] < 128).nonzero()[0]
    place = np.arange(len(found)) - np.repeat(starts, np.diff(np.append(starts, len(found))))
    return np.add.reduceat((found & 127) << 7 * place, starts)


def impact(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term of weight 1 adds to the score of a document that holds it ``times`` times."""
    return 1_000_000_000 * times // (1000 * times + 12 * norm)


def index_shard(doc_ids: np.ndarray, texts: pa.Array, n_docs: int, n_terms: int) -> pa.RecordBatch:
    """The blocks of one shard. The empty term's only block lists the documents and their norms instead."""
    text, terms = term_lists(texts)
    coded = terms.dictionary_encode()
    norm = 75 + 25 * np.bincount(text, minlength=len(texts)) * n_docs // max(n_terms, 1)
    held, times = np.unique(coded.indices.to_numpy().astype(np.int64) * len(texts) + text, return_counts=True)
    term, doc = np.divmod(held, len(texts))

    place = np.arange(len(term))
    run = np.append(True, term[1:] != term[:-1])[: len(term)]
    starts = ((place - np.maximum.accumulate(np.where(run, place, 0))) % BLOCK == 0).nonzero()[0]
    sizes = np.diff(np.append(starts, len(term)))
    step = np.diff(doc, prepend=0)
    step[starts] = 0  # the first document is kept beside the block
    # Each block holds its steps from document to document, then how often each has the term.
    at = place + np.repeat(starts, sizes)
    numbers = np.empty(2 * len(term), np.int64)
    numbers[at], numbers[at + np.repeat(sizes, sizes)] = step, times
    data, lengths = pack(numbers)
    ends = np.append(0, np.cumsum(lengths))[2 * np.append(starts, len(term))]
    blocks = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
    tops = np.maximum.reduceat(impact(times, norm[doc]), starts) if len(starts) else starts

    listed = np.concatenate([doc_ids, norm]).astype("<i8").tobytes()
    shard = np.full(len(starts) + 1, uuid.uuid4().int >> 65, np.int64)
    names = coded.dictionary.take(pa.array(term[starts]))
    columns = [
        pa.array(shard), pa.concat_arrays([pa.array([b""]), names]), pa.array(np.append(len(texts), sizes), pa.int32()),
        pa.array(np.append(0, doc[starts]), pa.int32()), pa.array(np.append(0, tops)), pa.concat_arrays([pa.array([listed]), blocks]),
    ]
    return pa.RecordBatch.from_arrays(columns, ["shard", "term", "n", "first", "top", "postings"])


def write_index(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Index every whole text in the new folder ``folder``, which all executors can reach.

    A null text has no terms. Rows without an id are left out; rows with equal
    ids are documents of their own.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, SHARD):
            text, _ = term_lists(batch.column(0))
            yield pa.RecordBatch.from_pydict({"docs": [len(np.unique(text))], "terms": [len(text)]})

    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    total = rows.select("text").mapInArrow(count, "docs bigint, terms bigint").agg(F.sum("docs").alias("docs"), F.sum("terms").alias("terms"))
    n_docs, n_terms = (n or 0 for n in total.first())

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, SHARD):
            yield index_shard(batch.column(0).to_numpy(), batch.column(1), n_docs, n_terms)

    rows.mapInArrow(index, INDEX_SCHEMA).write.parquet(f"{folder}/blocks")
    total.sparkSession.createDataFrame([(n_docs, n_terms)], "docs bigint, terms bigint").write.parquet(f"{folder}/totals")


class Postings:
    """A term's blocks in one shard."""

    def __init__(self, rows: list[dict]) -> None:
        rows.sort(key=lambda r: r["first"])
        self.first = np.array([r["first"] for r in rows])
        self.tops = np.array([r["top"] for r in rows])
        self.top = int(self.tops.max())
        self.packed = [r["postings"] for r in rows]
        self.open: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents of a block, and how often each has the term."""
        if i not in self.open:
            steps, times = np.split(unpack(self.packed[i]), 2)
            self.open[i] = self.first[i] + np.cumsum(steps), times
        return self.open[i]

    def blocks(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        docs, times = zip(*map(self.block, numbers.tolist()))
        return np.concatenate(docs), np.concatenate(times)


def best_of_shard(terms: list[tuple[int, Postings]], norm: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the best ``k`` and their scores; ``terms`` holds each term's weight and postings."""
    terms = sorted(terms, key=lambda t: -t[0] * t[1].top)
    rest = sum(w * p.top for w, p in terms)
    score = np.zeros(len(norm), np.int64)
    alive, least = None, 0  # the documents still in question, and the score of the k-th best so far
    for weight, postings in terms:
        rest -= weight * postings.top
        if alive is None and rest + weight * postings.top < least:  # no new document can get in from here on
            alive = (score > 0).nonzero()[0]
        if alive is None:
            docs, times = postings.blocks(np.arange(len(postings.first)))
        else:
            block = np.searchsorted(postings.first, alive, "right") - 1
            most = np.where(block >= 0, postings.tops[block], 0)
            kept = score[alive] + weight * most + rest >= least
            alive, block = alive[kept], block[kept]
            needed = np.unique(block[block >= 0])
            if not len(needed):
                continue
            docs, times = postings.blocks(needed)
        score[docs] += weight * impact(times, norm[docs])
        found = score if alive is None else score[alive]
        if len(found) > k:
            least = max(least, int(np.partition(found, -k)[-k]))
    docs = np.arange(len(score)) if alive is None else alive
    return docs[score[docs] >= max(least, 1)], score[docs[score[docs] >= max(least, 1)]]


def search(spark: SparkSession, folder: str, queries: DataFrame, k: int = 20, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for each query: ``(id, rank, doc_id, score)``.

    A term's weight falls with the number of documents that hold it; repeated
    terms of a query count as often as they come. Equal scores rank by
    ascending document id. Rows with equal ids are one query with all their
    terms. Queries without a term in any document have no rows.
    """
    shared_dir(spark)  # the folder for checkpoints
    blocks = spark.read.parquet(f"{folder}/blocks")
    n_docs = spark.read.parquet(f"{folder}/totals").first()["docs"]
    kind = queries.schema[id_col].dataType

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            text, terms = term_lists(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text)), terms], ["query", "term"])

    asked = queries.select(F.col(id_col), F.col(text_col)).mapInArrow(split, f"query {kind.simpleString()}, term binary").groupBy("query", "term").agg(F.count("*").alias("times"))
    holding = blocks.join(asked.select("term").distinct(), "term").groupBy("term").agg(F.sum("n").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1))).cast("bigint")
    weighed = asked.join(holding, "term").select("query", "term", (F.col("times") * weight).alias("weight")).checkpoint()

    groups = -(-weighed.select("query").distinct().count() // QUERIES)
    found = [_search_shards(blocks, weighed.where(F.pmod(F.xxhash64("query"), F.lit(groups)) == i), kind, k) for i in range(groups)]
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    rows = reduce(DataFrame.union, found, spark.createDataFrame([], FOUND_SCHEMA.format(kind.simpleString())))
    ranked = rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias(id_col), "rank", "doc_id", "score")


def _search_shards(blocks: DataFrame, weighed: DataFrame, kind, k: int) -> DataFrame:
    """Each shard's best documents for a group of queries that is small enough for the driver."""
    terms = defaultdict(list)
    for row in weighed.collect():
        terms[row["query"]].append((bytes(row["term"]), row["weight"]))
    ids = pa.array(list(terms), to_arrow_type(kind))

    def score(table: pa.Table) -> pa.Table:
        rows = defaultdict(list)
        for row in table.select(["term", "first", "top", "postings"]).to_pylist():
            rows[row["term"]].append(row)
        doc_ids, norm = np.split(np.frombuffer(rows.pop(b"")[0]["postings"], "<i8"), 2)
        lists = {t: Postings(r) for t, r in rows.items()}
        query, docs, scores = ([np.empty(0, np.int64)] for _ in range(3))
        for i, wanted in enumerate(terms.values()):
            found, points = best_of_shard([(w, lists[t]) for t, w in wanted if t in lists], norm, k)
            best = np.lexsort((doc_ids[found], -points))[:k]
            query.append(np.full(len(best), i))
            docs.append(doc_ids[found[best]])
            scores.append(points[best])
        return pa.table({"query": ids.take(pa.array(np.concatenate(query))), "doc_id": np.concatenate(docs), "score": np.concatenate(scores)})

    wanted = weighed.select("term").distinct().union(weighed.sparkSession.createDataFrame([(b"",)], "term binary"))
    return blocks.join(wanted, "term", "left_semi").groupBy("shard").applyInArrow(score, FOUND_SCHEMA.format(kind.simpleString()))
