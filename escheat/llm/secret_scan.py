"""Credential detection in text, using regex rules for known formats and a randomness model for other keys."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from escheat.llm.frames import PassthroughColumns
from escheat.llm.python_columns import replace_spans
from escheat.llm.secret_model import TOKEN_CHARACTER, RandomnessModel
from escheat.llm.texts import as_valid_text

RANDOM_KIND = "random"
_SECRET_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "evidence": pa.float64(),
}
_SPANS_TYPE = pa.list_(
    pa.struct(_SECRET_FIELDS | {"match_start": pa.int64(), "match_end": pa.int64()})
)


@dataclass(frozen=True)
class SecretRule:
    """A regex for a known secret format. The secret is capture group ``group``, of at least ``min_length`` characters.

    The pattern must be valid in both Python's ``re`` and RE2, which is used to prefilter candidate texts.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def spans(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """Yield (secret start, secret end, match start, match end) for each leftmost non-overlapping match.

        A match whose secret is too short is skipped, but still consumes its input.
        """
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.group]) >= self.min_length:
                yield *match.span(self.group), *match.span()


# Default rules: values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
RULES = (
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    rules: Sequence[SecretRule] = RULES,
    min_token_length: int = 16,
    min_evidence: float = 20.0,
) -> DataFrame:
    """Add a ``secrets`` column of spans (``kind``, ``start``, ``end``, ``evidence``) detected in the full ``text``.

    Every rule match produces a span. The model adds a span of kind ``random`` for each token with at least
    ``min_token_length`` characters and a log-likelihood ratio of at least ``min_evidence`` bits, unless a rule's span
    fully contains it. Offsets are zero-based code point indices with an exclusive end. Spans are sorted by start, then
    by rule order, and spans of different kinds may overlap. Null or empty text has no spans. ``match_start`` and
    ``match_end`` delimit the full regex match, which may include the name a secret is assigned to.
    """
    # A token includes trailing base64 padding, but not the "=" of an assignment.
    token_rule = SecretRule(
        RANDOM_KIND, f"{TOKEN_CHARACTER}{{{min_token_length},}}(?:==?\\B)?"
    )
    all_rules = [*rules, token_rule]

    def find_spans(text: str, matched_rules: Sequence[SecretRule]) -> list[tuple]:
        candidates = sorted(
            (start, all_rules.index(rule), *rest)
            for rule in matched_rules
            for start, *rest in rule.spans(text)
        )
        spans, max_end = [], 0
        for start, rule_index, end, *match_span in candidates:
            evidence = model.evidence(text[start:end])
            if all_rules[rule_index] is not token_rule or (
                evidence >= min_evidence and end > max_end
            ):
                spans.append(
                    (all_rules[rule_index].kind, start, end, evidence, *match_span)
                )
                max_end = max(max_end, end)
        return spans

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        match_flags = zip(
            *(
                pc.match_substring_regex(texts, rule.pattern).to_pylist()
                for rule in all_rules
            )
        )
        rules_per_text = (
            [rule for rule, matched in zip(all_rules, flags) if matched]
            for flags in match_flags
        )
        return pa.array(
            [
                text_rules and find_spans(text.as_py(), text_rules)
                for text, text_rules in zip(texts, rules_per_text)
            ],
            _SPANS_TYPE,
        )

    passthrough = PassthroughColumns(docs)
    return passthrough.restore(
        passthrough.rows.withColumn(
            "secrets", scan(as_valid_text(passthrough["text"]))
        ),
        "secrets",
    )


def redact_secrets(scanned: DataFrame, marker: str = "[secret]") -> DataFrame:
    """Replace the ``secrets`` spans in ``text`` with ``marker``, merging overlapping spans. Null text stays null."""
    return scanned.withColumn(
        "text", replace_spans(F.col("text"), F.col("secrets"), marker)
    )
