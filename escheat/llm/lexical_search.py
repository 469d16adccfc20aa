"""Exact BM25 search with integer scores over a forest of sparse ball trees.

Given N non-empty documents with L terms in total, a term with document frequency df has weight
``floor(1000 ln((2N + 2) / (2df + 1)))``. Its impact in a document of n terms, with term frequency tf, is
``10^9 tf div (1000 tf + 8 (10 + 90 n N div L))``, which is BM25 with k1 = 0.8 and b = 0.9. The score is the dot
product of the query's weights and the document's impacts.

The index is a table with one tree per row, built within each input partition so that texts and postings are never
shuffled. It is independent of the queries, which are broadcast in blocks of bounded size. Each task keeps every
query's top-k scores across trees, so pruning becomes more effective as the search proceeds.
"""

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escheat.files import Folder
from escheat.llm.arrow_texts import Tokens, lengths_to_offsets, terms_of
from escheat.llm.ball_tree import (
    BallTree,
    TopKHeap,
    encode_entry_keys,
    compute_tree_order,
)
from escheat.llm.frames import PassthroughColumns
from escheat.llm.python_columns import map_values
from escheat.llm.texts import as_bytes
from escheat.operators.joins import union_all
from escheat.operators.ranking import running_total
from escheat.scratch import materialize
from escheat.session import shuffle_partitions
from escheat.sources.store import StoredFiles

TERMS_PER_TREE = 600_000
BLOCK_BYTES = 4 << 20
# Fixed overheads: per document in a tree (in terms), and per term or result in a query block (in bytes).
_DOCUMENT_TERMS = 8
_ENTRY_BYTES = 16
_TREE_SCHEMA = "vocabulary binary, postings binary, documents binary, radii array<array<array<double>>>"
_CANDIDATE_SCHEMA = pa.schema(
    {"query": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()}
)
_TOTALS_FILE = "totals.json"


def _serialize_columns(**columns: pa.Array | np.ndarray) -> bytes:
    """Serialize columns to one compressed blob, so a batch of trees takes no more space in memory than on disk."""
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_columns(blob: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        blob.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _compute_impact_scores(
    term_freqs: np.ndarray, length_factors: np.ndarray
) -> np.ndarray:
    term_freqs = term_freqs.astype(np.int64)
    return 1_000_000_000 * term_freqs // (1000 * term_freqs + 8 * length_factors)


def _batch_documents_by_tree(
    batches: Iterable[pa.RecordBatch], terms_per_tree: int
) -> Iterator[tuple[list, list[pa.Array]]]:
    """Yield the IDs and terms of non-empty documents in batches of about ``terms_per_tree`` terms."""
    doc_ids, terms, tree_size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            if doc_terms := terms_of(text.as_py()):
                doc_ids.append(doc_id)
                terms.append(pa.array([doc_terms], pa.list_(pa.binary())))
                tree_size += len(doc_terms) + _DOCUMENT_TERMS
            if tree_size >= terms_per_tree:
                yield doc_ids, terms
                doc_ids, terms, tree_size = [], [], 0
    if doc_ids:
        yield doc_ids, terms


def _build_tree(
    doc_ids: list, terms: list[pa.Array], n_docs: int, n_terms: int
) -> pa.RecordBatch:
    tokens = Tokens.of(pa.concat_arrays(terms))
    doc_indices, term_ids, term_freqs = tokens.counted()
    length_factors = np.array(
        [10 + 90 * length * n_docs // n_terms for length in tokens.lengths().tolist()]
    )
    impacts = _compute_impact_scores(term_freqs, length_factors[doc_indices])
    doc_order = compute_tree_order(doc_indices, term_ids, impacts, len(doc_ids))
    positions = np.argsort(doc_order)[doc_indices]
    keys = encode_entry_keys(term_ids, positions)
    key_order = np.argsort(keys)
    tree = BallTree(keys[key_order], impacts[key_order], len(doc_ids))
    row = {
        "vocabulary": [
            _serialize_columns(
                term=tokens.distinct, n_docs=np.bincount(term_ids).astype(np.int32)
            )
        ],
        "postings": [
            _serialize_columns(
                place=positions[key_order].astype(np.int32),
                count=term_freqs[key_order].astype(np.int32),
            )
        ],
        "documents": [
            _serialize_columns(
                doc_id=pa.array(doc_ids, pa.int64()).take(doc_order),
                length_factor=length_factors[doc_order],
            )
        ],
        "radii": pa.array(
            [[level.tolist() for level in tree.radii]],
            pa.list_(pa.list_(pa.list_(pa.float64()))),
        ),
    }
    return pa.record_batch(row)


def _load_tree(row: pa.StructScalar) -> tuple[BallTree, pa.Array, list[float]]:
    """Deserialize a tree, its vocabulary and each document's tiebreaker (lowest ID first, nulls last)."""
    vocabulary, postings, documents = (
        _deserialize_columns(row[name])
        for name in ("vocabulary", "postings", "documents")
    )
    positions = postings["place"].to_numpy()
    keys = encode_entry_keys(
        np.repeat(np.arange(len(vocabulary)), vocabulary["n_docs"].to_numpy()),
        positions,
    )
    impacts = _compute_impact_scores(
        postings["count"].to_numpy(), documents["length_factor"].to_numpy()[positions]
    )
    tree = BallTree(
        keys,
        impacts,
        len(documents),
        [np.array(level) for level in row["radii"].as_py()],
    )
    return (
        tree,
        vocabulary["term"],
        [
            -math.inf if doc_id is None else -doc_id
            for doc_id in documents["doc_id"].to_pylist()
        ],
    )


@dataclass(frozen=True)
class LexicalIndex:
    """The materialized ``trees`` of a corpus, with its non-empty document count and total term count."""

    trees: DataFrame
    n_docs: int
    n_terms: int


def build_index(
    docs_df: DataFrame, terms_per_tree: int = TERMS_PER_TREE
) -> LexicalIndex:
    """Index the full ``text`` of every row by its integer ``doc_id``. Other columns are ignored.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Texts without terms,
    including nulls, are neither counted nor returned. Duplicate rows and IDs are separate documents. Each tree holds
    about ``terms_per_tree`` terms, or one longer document. The input is scanned twice: to count terms and to index them.
    """
    passthrough = PassthroughColumns(docs_df)
    texts_df = passthrough.rows.select(
        passthrough["doc_id"].cast("long").alias("doc_id"),
        as_bytes(passthrough["text"]).alias("text"),
    )
    lengths_df = texts_df.select(
        map_values(
            F.col("text"), lambda: lambda text: len(terms_of(text)), "long"
        ).alias("n")
    )
    n_docs, n_terms = lengths_df.selectExpr(
        "count_if(n > 0)", "coalesce(sum(n), 0)"
    ).first()

    def build_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_tree(*doc_batch, n_docs, n_terms)
            for doc_batch in _batch_documents_by_tree(batches, terms_per_tree)
        )

    return LexicalIndex(
        materialize(texts_df.mapInArrow(build_trees, _TREE_SCHEMA)), n_docs, n_terms
    )


def save_index(index: LexicalIndex, path: str) -> None:
    """Save an index to ``path``, replacing any existing one. An interrupted save leaves the previous index intact."""
    spark = index.trees.sparkSession
    totals = {"n_docs": index.n_docs, "n_terms": index.n_terms}

    def write(folder: str) -> None:
        index.trees.write.parquet(f"{folder}/trees")
        Folder(spark, folder).create_text(_TOTALS_FILE, json.dumps(totals))

    StoredFiles(spark, path).replace(write)


def load_index(spark: SparkSession, path: str) -> LexicalIndex:
    """Load the latest index saved at ``path``, failing if there is none. Searching it does not need the source texts."""
    folder = StoredFiles(spark, path).location()
    totals = json.loads(Folder(spark, folder).read_text(_TOTALS_FILE))
    return LexicalIndex(
        spark.read.schema(_TREE_SCHEMA).parquet(f"{folder}/trees"), **totals
    )


def _assign_query_ids(queries_df: DataFrame, top_k: int) -> DataFrame:
    """Return each item's distinct ``terms`` and its ``query`` ID, the cumulative size in bytes of all preceding items."""
    passthrough = PassthroughColumns(queries_df)
    terms = map_values(as_bytes(passthrough["text"]), lambda: terms_of, "array<binary>")
    item_terms_df = passthrough.rows.select(
        passthrough["item_id"].alias("item_id"), F.explode(terms).alias("term")
    ).distinct()
    size_bytes = F.sum(F.length("term") + _ENTRY_BYTES) + top_k * _ENTRY_BYTES
    sized_df = item_terms_df.groupBy("item_id").agg(
        F.collect_list("term").alias("terms"), size_bytes.alias("count")
    )
    return materialize(
        running_total(sized_df, ["item_id"]).selectExpr(
            "item_id", "terms", "before AS query"
        )
    )


def _compute_term_weights(
    index: LexicalIndex, broadcast_terms: Broadcast
) -> np.ndarray:
    """Compute the IDF weight of each distinct term in a query block from the vocabularies of all trees."""

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(broadcast_terms.value), np.int64)
        for vocabulary in (
            _deserialize_columns(blob)
            for batch in batches
            for blob in batch["vocabulary"]
        ):
            vocab_indices = pc.index_in(broadcast_terms.value, vocabulary["term"])
            doc_freqs += (
                vocabulary["n_docs"].take(vocab_indices).fill_null(0).to_numpy()
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "n_docs": doc_freqs[doc_freqs > 0]}
        )

    weights = np.zeros(len(broadcast_terms.value), np.int64)
    doc_freqs_df = index.trees.select("vocabulary").mapInArrow(
        count_doc_freqs, "term long, n_docs long"
    )
    for term_id, doc_freq in (
        doc_freqs_df.groupBy("term").agg(F.sum("n_docs")).collect()
    ):
        weights[term_id] = math.floor(
            1000 * math.log((2 * index.n_docs + 2) / (2 * doc_freq + 1))
        )
    return weights


def _search_block(index: LexicalIndex, queries: pa.Table, top_k: int) -> DataFrame:
    """Materialize each partition's top-k candidate documents for every query in a block."""
    sc = index.trees.sparkSession.sparkContext
    query_tokens = Tokens.of(queries["terms"].combine_chunks())
    broadcast_terms = sc.broadcast(query_tokens.distinct)
    query_vectors = (
        lengths_to_offsets(query_tokens.lengths()),
        query_tokens.spelling,
        query_tokens.each(_compute_term_weights(index, broadcast_terms)),
    )
    broadcast_block = sc.broadcast((queries["query"].to_pylist(), *query_vectors))

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, offsets, term_ids, weights = broadcast_block.value
        heaps = [TopKHeap(top_k) for _ in query_ids]
        for tree, vocabulary, tiebreakers in (
            _load_tree(row) for batch in batches for row in batch.to_struct_array()
        ):
            vocab_indices = (
                pc.index_in(broadcast_terms.value, vocabulary)
                .fill_null(-1)
                .to_numpy()[term_ids]
            )
            for query_heap, start, end in zip(heaps, offsets, offsets[1:]):
                matched = start + np.flatnonzero(vocab_indices[start:end] >= 0)
                tree.search(
                    vocab_indices[matched], weights[matched], tiebreakers, query_heap
                )
        candidates = [
            {
                "query": query_id,
                "doc_id": None if tiebreaker == -math.inf else -tiebreaker,
                "score": score,
            }
            for query_id, query_heap in zip(query_ids, heaps)
            for score, tiebreaker in query_heap.heap
        ]
        yield pa.RecordBatch.from_pylist(candidates, _CANDIDATE_SCHEMA)

    candidates_df = materialize(
        index.trees.mapInArrow(search_partition, "query long, doc_id long, score long")
    )
    broadcast_terms.destroy()
    broadcast_block.destroy()
    return candidates_df


def search_index(
    index: LexicalIndex,
    queries_df: DataFrame,
    top_k: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the exact ``top_k`` documents with a positive score for the ``text`` of each ``item_id``.

    Query terms are deduplicated. Rows with the same ID, including null, are merged into one query, and a query with
    no terms returns nothing. Ties are broken by ascending ``doc_id``, nulls last. The index is scanned for each
    ``block_bytes`` of queries; the corpus is never read.

    Returns:
        ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``; no rows if the index or the queries are empty.
    """
    if top_k < 1:
        raise ValueError("ask for at least one document")
    spark = queries_df.sparkSession
    query_terms_df = _assign_query_ids(queries_df, top_k)
    block_starts = range(
        0, (query_terms_df.agg(F.max("query")).first()[0] or 0) + 1, block_bytes
    )
    blocks = (
        query_terms_df.filter(F.col("query").between(start, start + block_bytes - 1))
        for start in block_starts
    )
    candidates_df = union_all(
        _search_block(index, block.select("query", "terms").toArrow(), top_k)
        for block in blocks
    )

    # Every task emits candidates for every query, so take a salted top-k first to limit the input to the final ranking.
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(math.isqrt(shuffle_partitions(spark))))
    for partition_cols in (("query", salt), ("query",)):
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(
                F.desc("score"), F.asc_nulls_last("doc_id")
            )
        )
        candidates_df = candidates_df.withColumn("rank", rank).filter(
            F.col("rank") <= top_k
        )
    return candidates_df.join(query_terms_df, "query").select(
        "item_id", "rank", "doc_id", "score"
    )
