"""Near-duplicate detection by SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from escheat.llm.frames import PassthroughColumns
from escheat.llm.gray_index import find_spanning_links
from escheat.llm.python_columns import map_values
from escheat.llm.texts import as_bytes
from escheat.operators.components import connected_components
from escheat.operators.joins import skew_join
from escheat.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Number of shingles per chunk, limited so the 16-bit counters can't overflow.
_CHUNK_SIZE = 65_535


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _CHUNK_SIZE):
        bit_counts += (
            np.unpackbits(hashes[start : start + _CHUNK_SIZE].view(np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit fingerprint of the full text as a long: the bitwise majority of its shingles' XXH64 hashes.

    Tied bits are 0. Only ASCII letters are lowercased, and repeated shingles are counted each time. A text with fewer
    than ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0.
    """
    return map_values(
        as_bytes(text),
        lambda: partial(_compute_fingerprint, shingle_words=shingle_words),
        "long",
    )


def _find_component_representatives(members: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to its ``leader``, the minimum ``member`` of its connected component."""
    fingerprints = materialize(
        members.groupBy("fingerprint").agg(F.min("member").alias("first"))
    )
    roots = connected_components(
        find_spanning_links(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    linked = materialize(fingerprints.join(roots, "fingerprint"))
    representatives = skew_join(
        linked, linked.groupBy("root").agg(F.min("first").alias("leader")), ["root"]
    )
    joined = fingerprints.join(
        representatives.select("fingerprint", "leader"), "fingerprint", "left"
    )
    return joined.selectExpr("fingerprint", "coalesce(leader, first) AS leader")


def add_component_ids(
    fingerprinted: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add ``component_id``, the minimum ``doc_id`` in each connected component of similar ``fingerprint`` values.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. They are deduplicated before the
    search, so a group of exact duplicates costs the same as one document. A null fingerprint is treated as 0. Null ids
    are ignored, so a component with only null ids has a null ``component_id``. The input is materialized once.
    """
    passthrough = PassthroughColumns(fingerprinted)
    fingerprint = F.coalesce(passthrough["fingerprint"].cast("long"), F.lit(0))
    members = materialize(passthrough.rows).withColumns(
        {"fingerprint": fingerprint, "member": passthrough["doc_id"]}
    )
    clustered = skew_join(
        members, _find_component_representatives(members, max_distance), ["fingerprint"]
    )
    return passthrough.restore(
        clustered.withColumnRenamed("leader", "component_id"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the minimum ``doc_id`` in each connected component of near-duplicate ``text``.

    Null ids sort last. Ties are broken by row hash, and exactly one of any identical rows is kept. Null and blank
    texts are duplicates of each other. The search uses only fingerprints, and the texts are shuffled once.
    """
    passthrough = PassthroughColumns(docs)
    doc_id = passthrough["doc_id"]
    text = passthrough["text"]
    member = F.struct(
        doc_id.isNull().alias("unnumbered"),
        doc_id.alias("id"),
        F.xxhash64(text).alias("content"),
    )
    members = materialize(
        passthrough.rows.select(
            member.alias("member"), simhash(text, shingle_words).alias("fingerprint")
        )
    )
    # A string join key lets the window and the join reuse the same partitioning.
    representatives = (
        _find_component_representatives(members, max_distance)
        .select(F.to_json("leader").alias("key"))
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(passthrough.row_hash())
    )
    numbered = passthrough.rows.withColumn("key", F.to_json(member)).withColumn(
        "repeat_number", row_number
    )
    return passthrough.restore(
        numbered.filter("repeat_number = 1").join(representatives, "key", "semi")
    )
