"""Bloom filters that drop unmatched rows before a join shuffles them.

A filter stores each 64-bit hash as a few bits of a single word. It has no false negatives and a false
positive rate of about 1 in 500, so an exact join must follow. Filters are sized to the number of hashes,
which keeps that rate constant at any scale.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escheat.functions import with_pushdown_barrier
from escheat.operators.joins import skew_join, union_all
from escheat.scratch import materialize

# Enough for 100 million hashes. Above this size, rows are shuffled once to join with their filter.
MAX_BROADCAST_BYTES = 256 * 2**20
_HASHES_PER_WORD = 3
_BITS_PER_HASH = 6
_SHARDS = 4096


def _bits(key: str) -> str:
    return " | ".join(
        f"shiftleft(1L, int(shiftright({key}, {6 * bit}) & 63))"
        for bit in range(_BITS_PER_HASH)
    )


def _word(key: str) -> str:
    return f"int(shiftrightunsigned({key}, {6 * _BITS_PER_HASH})) % _n_words"


def bloom_word_count(n_hashes: Column) -> Column:
    """Return ``_n_words``, the number of 64-bit words in a Bloom filter sized for ``n_hashes``."""
    return F.ceil(n_hashes / _HASHES_PER_WORD).cast("int").alias("_n_words")


def build_bloom_filters(
    rows: DataFrame, by: Sequence[str], hashes: Column
) -> DataFrame:
    """Build one Bloom filter (``_sieve``) per group of ``rows`` from their ``hashes`` arrays.

    All rows in a group must have the same ``_n_words``. The result is materialized and carries a join hint.
    """
    group_cols = [*by, "_n_words"]
    indexed = rows.select(*group_cols, F.explode(hashes).alias("key")).withColumn(
        "place", F.expr(_word("key"))
    )
    words = indexed.groupBy(*group_cols, "place").agg(
        F.expr(f"bit_or({_bits('key')}) AS bits")
    )
    sparse = words.groupBy(*group_cols).agg(
        F.expr("sort_array(collect_list(struct(place, bits))) AS words")
    )
    padding = "array_repeat(0L, word.place - if(i = 0, 0, words[i - 1].place + 1))"
    filters = materialize(
        sparse.selectExpr(
            *group_cols,
            f"flatten(transform(words, (word, i) -> array_append({padding}, word.bits))) AS _sieve",
        )
    )
    n_bytes = 8 * (filters.agg(F.sum("_n_words")).first()[0] or 0)
    return filters.hint(
        "broadcast" if n_bytes <= MAX_BROADCAST_BYTES else "shuffle_hash"
    )


def _might_contain(key: str) -> str:
    return f"(({_bits(key)}) & ~get(_sieve, {_word(key)})) = 0"


def apply_bloom_filter(
    rows: DataFrame, key: str, hash_value: Column, condition: str = "true"
) -> DataFrame:
    """Add ``hash_value`` as column ``key`` and keep rows whose ``_sieve`` might contain it and that meet ``condition``.

    Avoid lambdas and Python UDFs until ``_sieve`` is dropped: Spark would copy the filter into every row.
    """
    # IS TRUE stops Spark from reordering the predicates and evaluating the condition first, on every row.
    return rows.withColumn(key, with_pushdown_barrier(hash_value)).filter(
        f"({_might_contain(key)} AND ({condition})) IS TRUE"
    )


class KeyBloomFilter:
    """A null-safe Bloom filter on the ``keys`` of a materialized table. Probed rows must have the same key types."""

    def __init__(self, build_df: DataFrame, keys: Sequence[str]):
        self._shard = F.pmod(F.hash(*keys), F.lit(_SHARDS))
        self._hash = F.xxhash64(*keys)
        hashed = build_df.select(self._shard.alias("_shard"), self._hash.alias("_hash"))
        sizes = hashed.groupBy("_shard").agg(bloom_word_count(F.count("*")))
        self._sieves = build_bloom_filters(
            hashed.join(F.broadcast(sizes), "_shard"), ["_shard"], F.array("_hash")
        )

    def likely(self, rows: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus a few false positives."""
        sharded = rows.withColumn("_shard", self._shard).join(self._sieves, "_shard")
        return apply_bloom_filter(sharded, "_hash", self._hash).select(*rows.columns)

    def ruled_out(self, rows: DataFrame) -> DataFrame:
        """Return the complement of ``likely``: rows whose key is definitely not in the filter."""
        sharded = rows.withColumn("_shard", self._shard).join(
            self._sieves, "_shard", "left"
        )
        hashed = sharded.withColumn("_hash", with_pushdown_barrier(self._hash))
        return hashed.filter(f"({_might_contain('_hash')}) IS NOT TRUE").select(
            *rows.columns
        )


def sifted_join(
    rows: DataFrame, few: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left ``skew_join``, shuffling only the ``rows`` that pass a Bloom filter built from ``few``.

    ``few`` is materialized eagerly. A left join scans ``rows`` twice.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a sifted join is inner or left, not {how}")
    few = materialize(few)
    bloom_filter = KeyBloomFilter(few, keys)
    # Force a sort-merge join: names compress so well that on-disk size is no guide to whether a broadcast is safe.
    joined = skew_join(bloom_filter.likely(rows), few.hint("merge"), keys, how)
    return (
        joined if how == "inner" else union_all([joined, bloom_filter.ruled_out(rows)])
    )


def find_duplicate_candidates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows of a materialized table with duplicate ``keys`` (null-safe), plus a few false positives."""
    hashed = rows.withColumn("_keys", F.xxhash64(*keys))
    duplicate_hashes = materialize(hashed.groupBy("_keys").count().filter("count > 1"))
    return KeyBloomFilter(duplicate_hashes, ["_keys"]).likely(hashed).drop("_keys")


def drop_sparse_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate a table that has few duplicates. For unique rows, barring false positives, only a hash is shuffled."""
    hashed = rows.withColumn("_row", F.xxhash64(*rows.columns))
    duplicate_filter = KeyBloomFilter(
        materialize(hashed.groupBy("_row").count().filter("count > 1")), ["_row"]
    )
    return (
        duplicate_filter.ruled_out(hashed)
        .drop("_row")
        .union(duplicate_filter.likely(hashed).drop("_row").distinct())
    )
