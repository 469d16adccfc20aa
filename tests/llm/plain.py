"""Naive pure-Python reference implementations of the operators."""

import json
import math
import re
import struct
from collections import Counter
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import xxhash

from tests.compare import least_reachable

ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def hash_to_unit_interval(seed, *keys):
    """Reproduce Spark's chained XXH64 hash of a 32-bit seed and string keys, scaled to the interval (0, 1)."""
    state = xxhash.xxh64_intdigest(struct.pack("<i", seed), 42)
    for key in keys:
        state = (
            state if key is None else xxhash.xxh64_intdigest(str(key).encode(), state)
        )
    return ((state >> 12) + 0.5) / 2**52


def shard(key, topology, seed=0):
    """Return the shard number for a key, using weighted rendezvous hashing at each level of the topology."""
    candidates = [candidate for candidate in topology.shards if candidate.weight]
    for depth in (1, 2, 3):
        weights = Counter()
        for candidate in candidates:
            weights[candidate.path[:depth]] += candidate.weight
        selected_path = min(
            weights,
            key=lambda path: -math.log(
                hash_to_unit_interval(seed, key, json.dumps(path))
            )
            / weights[path],
        )
        candidates = [
            candidate
            for candidate in candidates
            if candidate.path[:depth] == selected_path
        ]
    return candidates[0].number


def fingerprint(text, shingle_words=3):
    tokens = words((text or "").translate(ASCII_LOWERCASE_TABLE))
    starts = range(max(1, len(tokens) - shingle_words + 1) if tokens else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(tokens[i : i + shingle_words]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def fingerprint_components(fingerprints, max_distance=3):
    """Map each unsigned fingerprint to the smallest one in its connected component, linking by Hamming distance."""
    edges = [
        pair
        for pair in combinations(set(fingerprints), 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    ]
    return least_reachable(set(fingerprints), edges)


def compute_text_statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def measure_contamination(text, benchmark_items, window_words=10):
    """Return the word count, the contaminated word count and the sorted IDs of the matching benchmark items."""

    def tokenize(value):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (value or "").translate(ASCII_LOWERCASE_TABLE),
        )

    tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in benchmark_items:
        item_tokens = tokenize(item_text)
        length = min(window_words, len(item_tokens))
        ngrams = {
            tuple(item_tokens[i : i + length])
            for i in range(len(item_tokens) - length + 1)
            if length
        }
        for start in range(len(tokens)):
            if tuple(tokens[start : start + length]) in ngrams:
                matched_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return (
        len(tokens),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def find_known_secrets(text, whole_matches=False):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    detectors = [
        ("assign", assignment_pattern, re.I | re.A, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 0, 16),
        ("hex", "[0-9a-f]+", 0, 0, 32),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, flags, group, min_length in detectors
        for match in re.finditer(pattern, text or "", flags)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
