"""Detect credentials using known patterns and the tokenizer's compression ratio.

A vocabulary trained on text has long tokens for words but not for random strings, so a high-entropy
string needs nearly one token per character.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.subwords import BytePairs
from tripflow.llm.texts import apply_text_kernel

# Maps each kind to (regex whose capture group is the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM_KIND = "random"

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
# Hexadecimal MD5 and SHA digests, UUIDs, ULIDs, and digests prefixed with their algorithm name.
_KNOWN_VALUE_PATTERNS = [
    r"(?:0x)?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})",
    r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"(?-i:0[0-9A-HJKMNP-TV-Z]{25})",
    r"(?:md5|sha\d+)-.*",
]
_KNOWN_PART_PATTERN = re.compile(
    rf"(?<![a-z0-9])(?:{'|'.join(_KNOWN_VALUE_PATTERNS)})(?![a-z0-9])", re.IGNORECASE
)
# Labels that precede a checksum or a base64-embedded file.
_ALLOWLISTED_LABEL_PATTERN = re.compile(
    r"""(?:md5|sha-?\d+|checksum|digest|etag|;base64,)["' :=]*\Z""", re.IGNORECASE
)
_LABEL_LOOKBEHIND_CHARS = 16
# An identifier or path segment: a number, or a single-case or camelCase word with an optional numeric suffix.
_IDENTIFIER_PART_PATTERN = re.compile(
    r"(?:[A-Z]*+|[A-Z]?[a-z]*+|[a-z]*+(?:[A-Z]{1,5}+[a-z]{2,}+\d{0,3}+)++[A-Z]{0,4})\d*+"
)
# Rare words compress as poorly as random strings but are shorter than this minimum length.
# Gene sequences and repetitive strings have fewer distinct letters.
_MIN_LETTER_KEY_LENGTH = 24
_MIN_DISTINCT_LETTERS = 8
_LETTER_RUN_PATTERN = re.compile(
    rf"[a-z]{{{_MIN_LETTER_KEY_LENGTH},}}|[A-Z]{{{_MIN_LETTER_KEY_LENGTH},}}"
)


def find_secrets(
    docs: DataFrame,
    vocabulary: BytePairs,
    max_chars_per_token: float = 1.9,
    min_length: int = 16,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` array of (``kind``, ``start``, ``end``) spans in zero-based, end-exclusive code points.

    Each pattern in ``SECRET_PATTERNS`` is matched independently, left to right, so spans of different kinds
    may overlap. The ``random`` kind covers any other run of at least ``min_length`` base64 or base64url
    characters with fewer than ``max_chars_per_token`` characters per token, excluding digests, UUIDs and
    identifiers made of words and numbers. A single-case run of letters is treated as a word unless it has
    at least 24 letters, of which at least eight are distinct.

    An ``assign`` span covers the assigned value. With ``whole_matches`` it starts at the name, such as ``token``.

    Spans are sorted by start, then by kind in the order above. Null and empty texts have no spans. Each row is
    scanned independently, regardless of its id, with no shuffle.
    """
    candidate_pattern = rf"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}"
    prefilter_pattern = "|".join(
        [*(pattern for pattern, _ in SECRET_PATTERNS.values()), candidate_pattern]
    )

    def find_spans(text: str) -> list[tuple[str, int, int]]:
        spans = list(_match_secret_patterns(text, whole_matches))
        is_covered = np.zeros(len(text), bool)
        for _, start, end in spans:
            is_covered[start:end] = True
        for match in re.finditer(candidate_pattern, text):
            if is_covered[slice(*match.span())].all() or _is_false_positive(match):
                continue
            if len(match[0]) < max_chars_per_token * vocabulary.count(match[0]):
                spans.append((RANDOM_KIND, *match.span()))
        return sorted(spans, key=lambda span: span[1])

    def scan_batch(texts: pa.Array) -> pa.Array:
        candidate_texts = pc.if_else(
            pc.match_substring_regex(texts, prefilter_pattern), texts, ""
        )
        return pa.array(
            [find_spans(text) if text else [] for text in candidate_texts.to_pylist()],
            pa.list_(_SPAN_TYPE),
        )

    return docs.withColumn(
        "secrets",
        apply_text_kernel(
            scan_batch, "array<struct<kind: string, start: long, end: long>>"
        ),
    )


def redact_secrets(
    text_column: str = "text",
    secrets_column: str = "secrets",
    placeholder: str = "[secret]",
) -> Column:
    """Replace the spans from ``find_secrets`` with ``placeholder``, merging overlaps. Null texts stay null."""

    def redact_text(text: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], placeholder]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                redact_text(text, row_spans) if row_spans else text
                for text, row_spans in rows
            ],
            pa.string(),
        )

    return F.arrow_udf(redact_batch, "string")(
        F.make_valid_utf8(text_column), secrets_column
    )


def _match_secret_patterns(
    text: str, whole_matches: bool
) -> Iterator[tuple[str, int, int]]:
    group = 0 if whole_matches else 1
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        matches = re.finditer(pattern, text, re.ASCII)
        yield from (
            (kind, *match.span(group))
            for match in matches
            if len(match[1]) >= min_length
        )


def _is_false_positive(match: re.Match) -> bool:
    if _ALLOWLISTED_LABEL_PATTERN.search(
        match.string, max(0, match.start() - _LABEL_LOOKBEHIND_CHARS), match.start()
    ):
        return True
    remainder = _KNOWN_PART_PATTERN.sub("", match[0])
    if any(
        len(set(run)) >= _MIN_DISTINCT_LETTERS
        for run in _LETTER_RUN_PATTERN.findall(remainder)
    ):
        return False
    return all(map(_IDENTIFIER_PART_PATTERN.fullmatch, re.split(r"[-_/+=]", remainder)))
