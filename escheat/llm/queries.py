"""Queries that run each operator on a directory of corpus tables with production settings.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations`` as ``<table>.parquet``.
Every query returns one narrow row per document, page, conversation or search result, so that runs can be compared.
"""

import os
from collections.abc import Mapping
from datetime import UTC, datetime
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escheat.files import Folder
from escheat.llm.alignment import align_tokens, score_links
from escheat.llm.capture_index import build_capture_histories, build_merged_index
from escheat.llm.chat import (
    ChatTemplate,
    find_split_conversations,
    format_chats,
    format_turns,
)
from escheat.llm.decontamination import find_contamination
from escheat.llm.language import identify_languages, train_dictionaries
from escheat.llm.lexical_search import build_index, search_index
from escheat.llm.mixing import mix_sources, compute_source_sizes
from escheat.llm.quality import evaluate_quality, add_text_statistics
from escheat.llm.quality_classifier import (
    add_style_features,
    score_quality,
    train_quality_model,
)
from escheat.llm.quotas import Source, compute_capped_targets
from escheat.llm.secret_model import bootstrap_samples, train_randomness_model
from escheat.llm.secret_scan import RANDOM_KIND, RULES, find_secrets
from escheat.llm.sharding import Topology, assign_shards, shard_for_key
from escheat.llm.simhash import simhash, add_component_ids
from escheat.llm.texts import as_bytes, words
from escheat.llm.toxicity import score_toxicity, train_toxicity_model
from escheat.llm.vocabularies import TokenizerFile
from escheat.llm.warc import write_archives
from escheat.operators.joins import skew_join
from escheat.scratch import materialize, output_folder

CRAWL_TIME = datetime(2025, 6, 15, tzinfo=UTC)
EIGHT_SHARDS = Topology.uniform(regions=2, racks_per_region=2, shards_per_rack=2)
# Weights are assigned to sources round-robin, the budget is a multiple of corpus size, and epochs are capped per source.
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_EPOCHS = 2
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
# Spark's default minimum file split size, and the minimum input size that justifies a task for an expensive operator.
_SPLIT_BYTES = 4 << 20
_TASK_BYTES = 256 << 10


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def read_repartitioned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all documents for an operator that is much more expensive than the scan.

    A table too small to yield one split per core is repartitioned across the cores. Larger tables are never shuffled.
    """
    docs = read_table(spark, sf_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    table_bytes = Folder(spark, f"{sf_dir}/documents.parquet").size()
    n_tasks = min(n_cores, table_bytes // _TASK_BYTES)
    return (
        docs.repartition(n_tasks)
        if n_tasks > 1 and table_bytes < n_cores * _SPLIT_BYTES
        else docs
    )


def mix_targets(sizes: Mapping[Source, int]) -> dict[Source, float]:
    """Compute the target word count for each source. Weights are assigned in the order of ``sizes``."""
    return compute_capped_targets(
        sizes,
        dict(zip(sizes, cycle(MIX_WEIGHTS))),
        MIX_BUDGET * sum(sizes.values()),
        MIX_EPOCHS,
    )


def _in_fold(n_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def warc_captures(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    crawl_time: datetime = CRAWL_TIME,
) -> DataFrame:
    """Write the pages to WARC archives as one crawl, read them back, and list the captures in their merged index."""
    folder = output_folder(spark, out_dir)
    write_archives(
        read_table(spark, sf_dir, "pages").withColumn("captured_at", F.lit(crawl_time)),
        folder,
    )
    captures = build_capture_histories(build_merged_index(spark, [folder]))
    index_columns = ("url_key", "timestamp", "position", "capture_number")
    return captures.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        *index_columns,
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on two thirds of the documents and return the predicted language and its margin for every document."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", "lang", _in_fold(3, 1).alias("held_out")
    )
    predictions = identify_languages(
        docs, train_dictionaries(docs.filter("NOT held_out"))
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "best_language AS lang_pred",
        "margin AS score",
        "rejected",
    )


def shard_placements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to eight shards by id, and also return each document's shard after adding a ninth."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.length(as_bytes(F.col("text"))).cast("long") + 1).alias("size"),
        F.crc32(as_bytes(F.col("text"))).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rebalanced_shard = shard_for_key(
        F.col("doc_id"), EIGHT_SHARDS.with_shard("region-0", "rack-0")
    )
    return assign_shards(docs, EIGHT_SHARDS, shuffle_by="doc_id").withColumn(
        "grown_shard", rebalanced_shard
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and hash each document's rule-based secret matches, and list all spans, including model detections.

    A span covers the full match, so for an assignment it starts at the variable name.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scanned = find_secrets(docs, train_randomness_model(bootstrap_samples(docs)))
    kind_rank_sql = f"array_position(array{(*(rule.kind for rule in RULES), RANDOM_KIND)}, one.kind)"
    match_sql = f"named_struct('start', one.match_start, 'place', {kind_rank_sql}, 'end', one.match_end, 'kind', one.kind)"
    scanned = scanned.withColumn(
        "secrets", F.expr(f"sort_array(transform(secrets, one -> {match_sql}))")
    )

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return scanned.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, span -> span.kind = '{rule.kind}'))) AS n_{rule.kind}"
            for rule in RULES
        ),
        f"sha2({format_spans(f"filter(secrets, one -> one.kind != '{RANDOM_KIND}')")}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed rules and the outlier check."""
    docs = read_repartitioned_documents(spark, sf_dir).select(
        "doc_id", "text", "lang", "source"
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_quality(add_text_statistics(docs).drop("text"))
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on four fifths of the labels and score every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(5, 0)
    scored = score_toxicity(
        docs,
        train_toxicity_model(
            docs, read_table(spark, sf_dir, "labels").filter(~held_out)
        ),
    )
    with_holdout = scored.withColumn("held_out", held_out)
    return with_holdout.selectExpr(
        "doc_id", "held_out", "toxicity AS score", "int(toxicity >= 0.5) AS predicted"
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its connected component of near-duplicates."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", simhash(F.col("text")).alias("fingerprint")
    )
    return add_component_ids(docs).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that are covered by benchmark n-grams, and hash the matching item ids."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, sf_dir, "benchmark")).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words the mix takes from each document, along with its source's size and target."""
    docs = read_table(spark, sf_dir, "documents")
    word_count = F.size(words(F.col("text"))).cast("long")
    doc_sizes = materialize(
        docs.select(
            "doc_id", word_count.alias("size"), F.array("source").alias("sources")
        )
    )
    sizes = compute_source_sizes(doc_sizes)
    targets = mix_targets(sizes)
    mixed = mix_sources(doc_sizes, targets, MIX_EPOCHS)

    columns = [list(sizes), list(sizes.values()), [targets[source] for source in sizes]]
    schema = pa.schema(
        {"source": pa.string(), "source_size": pa.int64(), "target": pa.float64()}
    )
    source_stats = F.broadcast(spark.createDataFrame(pa.table(columns, schema=schema)))
    enriched = mixed.join(source_stats, F.expr("sources[0] <=> source"))
    return enriched.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on two thirds of the labels and score every document. Both steps share a single scan of the text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(3, 1)
    doc_features = materialize(add_style_features(docs).drop("text"))
    model = train_quality_model(
        doc_features, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    scored = score_quality(doc_features, model).withColumn("held_out", held_out)
    return scored.selectExpr(
        "doc_id",
        "held_out",
        "quality AS score",
        "int(quality >= 0.5) AS predicted",
        "log_odds",
    )


def token_alignments(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Summarize each document's token alignment as counts and a digest, and score its links by corpus frequency.

    Both tokenizers are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizer_a, tokenizer_b = (
        TokenizerFile.read(f"{folder}/{name}") for name in ALIGNED_TOKENIZERS
    )
    aligned = align_tokens(
        read_repartitioned_documents(spark, sf_dir).select("doc_id", "text"),
        tokenizer_a,
        tokenizer_b,
    )
    count_columns = {
        "n_a": "a_ids",
        "n_b": "b_ids",
        "n_groups": "groups",
        "n_links": "links",
    }
    summaries = aligned.selectExpr(
        "bigint(doc_id) AS doc_id",
        *(
            f"bigint(size({column})) AS {name}"
            for name, column in count_columns.items()
        ),
        "if(grouped_ids = '', '', sha2(grouped_ids, 256)) AS groups_sha256",
        "id_pairs",
    )
    return score_links(summaries).select(
        "doc_id", *count_columns, "n_best", "count_sum", "groups_sha256"
    )


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 for each benchmark item, to surface paraphrased contamination."""
    return search_index(
        build_index(read_repartitioned_documents(spark, sf_dir)),
        read_table(spark, sf_dir, "benchmark"),
    )


def _digest_formatted_chats(
    chats: DataFrame, split_conversations: DataFrame
) -> DataFrame:
    """Hash each conversation's turns and loss-span text, parsed back from the formatted ``chats``.

    Conversations not in ``split_conversations`` are hashed before the shuffle. Partial SHA-256 digests can't be merged,
    so the rows of a split conversation are concatenated before hashing, with its null turns last.
    """
    template = ChatTemplate()
    formatted = F.col("formatted")
    parsed = chats.select(
        "conv_id",
        F.struct(F.isnull("part"), "part", "piece").alias("place"),
        F.length(formatted).alias("chars"),
        template.turns(formatted).alias("turns"),
        F.array_join(template.trained_texts(formatted, F.col("loss_spans")), "").alias(
            "trained"
        ),
    )
    split_conversations = materialize(split_conversations).withColumn(
        "is_cut", F.lit(True)
    )

    def digest(text: Column) -> Column:
        chunk = F.when(F.col("is_cut"), text).otherwise(F.sha2(text, 256))
        chunks = F.sort_array(F.collect_list(F.struct("place", chunk.alias("piece"))))
        concatenated = F.array_join(chunks["piece"], "")
        return F.when(F.col("is_cut"), F.sha2(concatenated, 256)).otherwise(
            concatenated
        )

    serialized_turns = F.expr(
        r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    )
    return (
        skew_join(parsed, split_conversations, ["conv_id"], "left", nulls_equal=True)
        .groupBy("conv_id", "is_cut")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            digest(serialized_turns).alias("turns_sha256"),
            F.sum(F.length("trained")).alias("loss_chars"),
            digest(F.col("trained")).alias("loss_sha256"),
            F.sum("chars").alias("formatted_chars"),
        )
        .drop("is_cut")
    )


def conversation_digests(
    events: DataFrame, message_key: str | None = None
) -> DataFrame:
    """Merge chat events into turns, format them, and hash each conversation as parsed back from the output."""
    return _digest_formatted_chats(
        format_chats(events, message_key=message_key), find_split_conversations(events)
    )


def chat_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format the completed turns in ``conversations`` and hash each conversation as parsed back from the output."""
    turns = read_table(spark, sf_dir, "conversations")
    return _digest_formatted_chats(format_turns(turns), find_split_conversations(turns))
