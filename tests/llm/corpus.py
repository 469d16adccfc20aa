"""Small test corpora. All text is synthetic."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
TURNS_SCHEMA = "conv_id long, turn int, role string, text string"
SYLLABLES = {
    "aa": "ka ki ku ma mi mu ta ti tu na".split(),
    "bb": "sch ber ung ein lich keit ver ach".split(),
    "cc": "eau ré que ment oi è tion ier".split(),
}


def generate_text(seed, n_words, lang="aa"):
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_edge_case_documents():
    """Return typical rows plus edge cases: nulls in every column, blank and very long text, duplicate IDs and rows."""
    typical_rows = [
        (n, generate_text(n, 60 + n, lang), lang, f"s{n % 2}")
        for n, lang in enumerate([*SYLLABLES] * 4)
    ]
    return [
        *typical_rows,
        typical_rows[0],
        (1, generate_text("same id", 70), "aa", "s0"),
        (None, generate_text("no id", 80), "aa", "s1"),
        (None, None, None, None),
        (20, None, "aa", "s0"),
        (21, "", "bb", None),
        (22, " \t\n\x0b\x0c\r ", None, "s1"),
        (23, "Ünï 𝒜 B   ÉÉ\x00 12", "cc", "s0"),
        (24, "one two", "aa", "s0"),
        (-25, generate_text("long", 80_000), "aa", "s1"),
        (26, generate_text("no labels", 90), None, None),
    ]


def make_edge_case_tables():
    """Return the rows and schema of each query input table, covering nulls, ties and duplicates."""
    docs = make_edge_case_documents()
    labels = [(n, n % 2, n % 3 // 2) for n in range(22)] + [
        (None, 1, 1),
        (2, None, None),
        (3, 1, 0),
    ]
    items = [(1, docs[2][1][:150]), (1, "two"), (2, None), (3, "ÉÉ"), (3, "ÉÉ")]
    pages = [
        (1, "http://a.example/", "<p>é"),
        (2, None, "<p>é"),
        (3, "http://a.example/", None),
        (4, "", ""),
    ]
    turns = [
        *[(1, 0, "user", "twice")] * 2,
        (1, 0, "assistant", "same turn \\ <s>"),
        (1, 1, None, None),
    ]
    turns += [
        (n // 300, None if n < 600 else n, "assistant", f"é{n}")
        for n in range(300, 1200)
    ]
    return {
        "documents": (docs, DOCUMENTS_SCHEMA),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "benchmark": (items, "item_id long, text string"),
        "pages": (pages, "page_id long, url string, html string"),
        "conversations": (turns, TURNS_SCHEMA),
    }


def table(spark, rows, schema=DOCUMENTS_SCHEMA, n_partitions=3):
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, n_partitions), schema
    )
