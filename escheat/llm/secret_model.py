"""Character-level Markov models that distinguish random strings from ordinary identifiers."""

import re
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escheat.llm.frames import stratified_sample
from escheat.operators.joins import union_all

# Character classes used in keys and identifiers. A space marks the start of a token.
_CHAR_CLASSES = (
    " ",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "_-/",
    "+",
)
TOKEN_CHARACTER = "[A-Za-z0-9_/+-]"
_ALPHABET = "".join(_CHAR_CLASSES)
_BYTE_TO_CODE = bytes(max(0, _ALPHABET.find(chr(byte))) for byte in range(256))
_CODE_TO_CLASS = np.repeat(
    np.arange(len(_CHAR_CLASSES)), [len(chars) for chars in _CHAR_CLASSES]
)
_BACKOFF_COUNT = 100
_CLASS_SMOOTHING_WEIGHT = 0.25

# Alphabets commonly used for generated keys.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)
# Words that are common in source code identifiers but may be missing from a prose corpus.
CODE_WORDS = """
    abstract account adapter address application array async backup base buffer build cache callback check class client
    column command config connection context controller convert count create current database default delete directory
    display document download element error event exception execute export factory fetch field file filter format
    function get graph group handler header helper http image import index input instance interface item java job json
    key layout length library limit list load local lock manager map max message method module name network next node
    number object offset option output package parser path policy process property provider proxy public query queue
    read request resource response result schema server service session set size source status stream string system
    table test thread timeout type update user util validate value version view widget window worker write zone
""".split()


def _encode_characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode().translate(_BYTE_TO_CODE), np.uint8)


def _estimate_trigram_probabilities(trigram_counts: np.ndarray) -> np.ndarray:
    """Estimate the probability of each character given the previous two, from trigram counts.

    Sparse contexts back off to bigrams, then to character classes. The class model is also interpolated with a fixed
    weight, so words from an unseen language still score as words rather than as noise.
    """
    bigram_counts = trigram_counts.sum(axis=0)
    class_probs = np.ones((len(_CHAR_CLASSES), len(_CHAR_CLASSES)))
    np.add.at(class_probs, np.ix_(_CODE_TO_CLASS, _CODE_TO_CLASS), bigram_counts)
    class_probs /= class_probs.sum(axis=1, keepdims=True) * np.bincount(_CODE_TO_CLASS)
    probs = class_prior = class_probs[np.ix_(_CODE_TO_CLASS, _CODE_TO_CLASS)]
    for counts in (bigram_counts, trigram_counts):
        probs = (counts + _BACKOFF_COUNT * probs) / (
            counts.sum(axis=-1, keepdims=True) + _BACKOFF_COUNT
        )
    return (1 - _CLASS_SMOOTHING_WEIGHT) * probs + _CLASS_SMOOTHING_WEIGHT * class_prior


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random string vs. identifier), in bits, for the last character of each trigram."""

    log_ratios: np.ndarray

    def evidence(self, token: str) -> float:
        """Return the maximum log-likelihood ratio over all substrings, so a word-like prefix can't mask a key."""
        codes = _encode_characters(
            "  " + "".join(re.findall(f"{TOKEN_CHARACTER}+", token))
        )
        prefix_sums = np.cumsum(
            self.log_ratios[codes[:-2], codes[1:-1], codes[2:]], dtype=np.float64
        )
        return float(
            np.max(
                prefix_sums - np.minimum(np.minimum.accumulate(prefix_sums), 0),
                initial=0,
            )
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train second-order Markov models for both labels on all tokens in the (``sample``, ``is_random``) rows.

    Trigrams are counted in Spark, and the alphabet size bounds the collected result. Rows containing a null are
    skipped, and duplicate rows are counted each time. With no samples, the model scores every token as 0.
    """
    tokens = F.explode(F.regexp_extract_all("sample", F.lit(f"{TOKEN_CHARACTER}+"), 0))
    tokenized = samples.dropna(subset="is_random").select(
        "is_random", tokens.alias("token")
    )
    trigrams = F.explode(
        F.regexp_extract_all(F.concat(F.lit("  "), "token"), F.lit("(?=(...))"), 1)
    )
    observed = (
        tokenized.select("is_random", trigrams.alias("trigram"))
        .groupBy("is_random", "trigram")
        .count()
        .toArrow()
    )

    counts = np.zeros((2, *[len(_ALPHABET)] * 3))
    char_codes = (
        _encode_characters("".join(observed["trigram"].to_pylist())).reshape(-1, 3).T
    )
    counts[observed["is_random"].to_numpy().astype(int), *char_codes] = observed[
        "count"
    ].to_numpy()
    return RandomnessModel(
        np.log2(
            _estimate_trigram_probabilities(counts[1])
            / _estimate_trigram_probabilities(counts[0])
        ).astype(np.float32)
    )


def _choose_by_hash(options: Column, *keys: Column | str) -> Column:
    return F.get(options, F.pmod(F.xxhash64(*keys), F.size(options)).cast("int"))


def _generate_identifier(parts: Column) -> Column:
    """Join lowercase words in a hash-selected naming style, such as snake_case, camelCase or a URL path."""
    capitalized = F.transform(parts, lambda part: F.initcap(part))
    suffix = F.pmod(
        F.xxhash64(parts, F.lit("number")),
        _choose_by_hash(F.lit([10, 100, 10_000]), parts, F.lit("digits")),
    )
    styles = F.array(
        F.array_join(parts, ""),
        F.array_join(parts, "_"),
        F.array_join(parts, "-"),
        F.array_join(capitalized, ""),
        F.concat(parts[0], F.array_join(F.slice(capitalized, 2, 2), "")),
        F.upper(F.array_join(parts, "_")),
        F.upper(F.array_join(parts, "")),
        F.concat_ws("/", parts, suffix.cast("string")),
        F.concat(F.array_join(parts, "_"), suffix.cast("string")),
    )
    return _choose_by_hash(styles, parts)


def bootstrap_samples(
    docs: DataFrame, max_docs: int = 300, n_generated: int = 30_000, seed: int = 0
) -> DataFrame:
    """Generate labelled samples for an unlabelled corpus, so training never requires real credentials.

    Positive samples are ``n_generated`` seeded random strings over common key alphabets. Negative samples are numbers
    and identifiers, the latter built from ``CODE_WORDS`` and from the ``text`` of at most ``max_docs`` documents.
    """
    seeds = docs.sparkSession.range(n_generated).select(
        F.xxhash64(F.lit(seed), "id").alias("seed")
    )
    alphabets = seeds.withColumn(
        "alphabet", F.split(_choose_by_hash(F.lit(list(KEY_ALPHABETS)), "seed"), "")
    )
    key_chars = F.transform(
        F.sequence(F.lit(1), F.lit(32)),
        lambda i: _choose_by_hash(F.col("alphabet"), "seed", i),
    )
    random_keys = alphabets.select(F.array_join(key_chars, "").alias("sample"))

    vocabulary = F.split(F.lit(" ".join(CODE_WORDS)), " ")
    code_parts = seeds.select(
        F.array(
            *(_choose_by_hash(vocabulary, "seed", F.lit(i)) for i in range(3))
        ).alias("parts")
    )
    texts = stratified_sample(
        docs.select(F.isnull("text").alias("missing"), "text"),
        "missing",
        max_docs,
        seed,
    )
    phrases = F.regexp_extract_all(
        F.lower("text"), F.lit(r"(?<!\S)[a-z]{1,15} [a-z]{1,15} [a-z]{1,15}\b"), 0
    )
    corpus_parts = texts.select(F.explode(phrases).alias("phrase")).select(
        F.split("phrase", " ").alias("parts")
    )
    identifiers = code_parts.unionByName(corpus_parts).select(
        _generate_identifier(F.col("parts")).alias("sample")
    )
    numbers = seeds.filter("pmod(seed, 10) = 0").select(
        F.col("seed").cast("string").alias("sample")
    )

    labelled = ((random_keys, True), (identifiers, False), (numbers, False))
    return union_all(
        df.withColumn("is_random", F.lit(is_random)) for df, is_random in labelled
    )
