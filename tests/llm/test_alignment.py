import os
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from escheat.llm import token_windows
from escheat.llm.alignment import align_tokens, count_id_pairs, score_links
from escheat.llm.queries import ALIGNED_TOKENIZERS, read_table, token_alignments
from escheat.llm.token_windows import align_texts
from escheat.llm.vocabularies import TokenizerFile
from tests.compare import assert_same_rows
from tests.llm.corpus import make_edge_case_documents, table

EDGE_CASE_TOKENS = [
    "<|endoftext|>",
    "<s>",
    "<0x41>",
    "<unk>",
    "'s",
    "the",
    "日本",
    "𝒜",
    "7",
]
EDGE_CASE_TOKENS += [" ", "   ", "\n", "\r\n", "\x1c", "\x85"]


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def files():
    return [TokenizerFile.read(get_tokenizer_path(name)) for name in ALIGNED_TOKENIZERS]


@cache
def loaded():
    return [file.load() for file in files()]


@cache
def originals():
    """Load both reference tokenizers with their native libraries."""
    tokenizer_a = tokenizers.Tokenizer.from_file(
        get_tokenizer_path(ALIGNED_TOKENIZERS[0])
    )
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(ALIGNED_TOKENIZERS[1])
    )


def align_by_bytes(text):
    """Return both token ID lists, the serialized groups and the links, by mapping each byte to its token per side."""
    if not text or "▁" in text:
        return [], [], "", []
    tokenizer_a, tokenizer_b = originals()
    encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    b_ids = tokenizer_b.encode(text)
    a_ids = encoded.ids
    a_sizes = [len(token) for token in encoded.tokens]
    b_sizes = [
        (
            1
            if tokenizer_b.is_byte(n)
            else len(tokenizer_b.id_to_piece(n).replace("▁", " ").encode())
        )
        for n in b_ids
    ]
    byte_to_token = [
        [index for index, size in enumerate(sizes) for _ in range(size)]
        for sizes in (a_sizes, b_sizes)
    ]
    ends = sorted({*accumulate(a_sizes)} & {*accumulate(b_sizes)})
    groups = [
        "|".join(
            ",".join(map(str, ids[lookup[start] : lookup[end - 1] + 1]))
            for ids, lookup in zip((a_ids, b_ids), byte_to_token)
        )
        for start, end in pairwise([0, *ends])
    ]
    return a_ids, b_ids, ";".join(groups), sorted(set(zip(*byte_to_token, strict=True)))


def expected_rows(docs):
    aligned = [(doc_id, *align_by_bytes(text)) for doc_id, text, *_ in docs]
    pairs = [
        [(a_ids[a], b_ids[b]) for a, b in links]
        for _, a_ids, b_ids, _, links in aligned
    ]
    counts = Counter(pair for doc_pairs in pairs for pair in set(doc_pairs))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return [
        (doc_id, len(a_ids), len(b_ids), groups.count("|"), len(doc_pairs))
        + (
            sum(counts[pair] == max_counts[pair[0]] for pair in doc_pairs),
            sum(counts[pair] for pair in doc_pairs),
        )
        + (groups and sha256(groups.encode()).hexdigest(),)
        for (doc_id, a_ids, b_ids, groups, _), doc_pairs in zip(aligned, pairs)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_TOKENS) | st.text(max_size=3) | st.just("▁")
        ).map("".join),
        max_size=5,
    )
)
def test_windowed_alignment_matches_full_text_alignment(texts):
    for text, actual in zip(
        texts,
        align_texts(pa.array(texts, pa.string()), *loaded()).to_pylist(),
        strict=True,
    ):
        a_ids, b_ids, groups, links = align_by_bytes(text)
        assert (actual["a_ids"], actual["b_ids"], actual["grouped_ids"]) == (
            a_ids,
            b_ids,
            groups,
        )
        assert [(link["a"], link["b"]) for link in actual["links"]] == links
        sizes = [
            [side.count(",") + 1 for side in group.split("|")]
            for group in groups.split(";")
            if group
        ]
        assert [[group["n_a"], group["n_b"]] for group in actual["groups"]] == sizes
        pairs = sorted(Counter((a_ids[a], b_ids[b]) for a, b in links).items())
        assert [
            ((pair["a_id"], pair["b_id"]), pair["n_links"])
            for pair in actual["id_pairs"]
        ] == pairs


def test_duplicate_windows_are_aligned_once(monkeypatch):
    window_counts = []
    original_align = token_windows._align_windows
    monkeypatch.setattr(
        token_windows,
        "_align_windows",
        lambda a, b: window_counts.append(len(a.edges) - 1) or original_align(a, b),
    )
    align_texts(
        pa.array(["kakimu tanaki kakimu", "tanaki kakimu mimu"] * 50), *loaded()
    )
    assert window_counts == [3]


def test_long_whitespace_run_matches_reference_encoding():
    text = "a \x1c  b\n\n c\x85\x85'd" + " " * 1_100_000 + "end \n"
    assert loaded()[0].encode(text).tolist() == originals()[0].encode(f" {text}").ids


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerFile.read(get_tokenizer_path("word_bpe_49k.json")).load()


@pytest.mark.parametrize(
    ("memo_bytes", "max_broadcast_pairs"), [(1 << 20, 10**6), (300, 0)]
)
def test_edge_case_scores_are_independent_of_cache_size_and_join_strategy(
    spark, memo_bytes, max_broadcast_pairs
):
    rows = [
        *make_edge_case_documents(),
        (30, "a▁b", None, None),
        *[(31, " ".join(EDGE_CASE_TOKENS), None, None)] * 12,
    ]
    docs = table(spark, rows).selectExpr(
        "*", "1 AS row", "2 AS count", "3 AS alignment", "4 AS Links", "5 AS n_best"
    )
    scored = score_links(align_tokens(docs, *files(), memo_bytes), max_broadcast_pairs)
    actual = scored.selectExpr(
        "doc_id", "n_best", "count_sum", "row", "count", "alignment"
    ).collect()
    assert_same_rows(
        actual, [(row[0], *row[5:7], 1, 2, 3) for row in expected_rows(rows)]
    )


def test_count_id_pairs_counts_documents_and_flags_tied_best_pairs(spark):
    rows = [
        ([(1, 7, 50), (2, 7, 1)],),
        ([(1, 8, 1), (2, 7, 1), (2, 9, 1)],),
        ([],),
        (None,),
    ]
    counts = count_id_pairs(
        table(spark, rows, f"id_pairs {token_windows.ALIGNMENT['id_pairs']}")
    )
    assert_same_rows(
        counts.collect(),
        [(1, 7, 1, True), (1, 8, 1, True), (2, 7, 2, True), (2, 9, 1, False)],
    )


def test_token_alignments_query_matches_reference(spark, corpus):
    result_df = token_alignments(spark, corpus)
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 7 + ["string"]
    assert_same_rows(
        result_df.collect(),
        expected_rows(read_table(spark, corpus, "documents").collect()),
    )
