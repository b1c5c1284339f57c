"""Detect and mask credentials using three regex rules, with Markov models as a fallback."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from chartspark.llm.batches import text_function
from chartspark.llm.randomness import TOKEN_CHARACTERS, RandomnessModel
from chartspark.llm.tables import with_text

RULE_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"

_ASSIGNMENT = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_SEGMENT = re.compile("[^/]+")
_PLAIN_NAME = re.compile(r"[A-Z]?[a-z_-]*[0-9]*")
# Match a URL up to its query string, looking back a limited distance for its start.
_URL_PREFIX = re.compile(r"(?:://|\bwww\.)[^\s?#:]*(?::[0-9]*/?)?\Z")
_URL_LOOKBACK_CHARACTERS = 2000
_FINDINGS_SCHEMA = "array<struct<kind: string, start: long, end: long, secret_start: long, score: double>>"


class Finding(NamedTuple):
    """A match as code point offsets, end exclusive. The secret value begins at ``secret_start``."""

    kind: str
    start: int
    end: int
    secret_start: int
    score: float | None


@dataclass(frozen=True)
class SecretScanner:
    """Detect secrets using regex rules and a randomness model.

    ``assign`` matches a password, secret, token or API key assigned a value of 8 or more
    characters, ``access`` a cloud access key id, and ``hex`` 32 or more consecutive hexadecimal
    digits. Rule matches are always reported. ``random`` matches any token of at least
    ``min_length`` characters whose log-likelihood ratio is at least ``min_score`` and that is not
    fully covered by rule matches. In URLs and paths, only high-scoring segments are reported.
    """

    model: RandomnessModel
    min_length: int = 20
    min_score: float = 12.0

    def find(self, texts: list[str]) -> list[list[Finding]]:
        """Return each text's findings, sorted by start offset, then by kind in the order above."""
        text_array = pa.array(texts, pa.large_string())
        findings = [[] for _ in texts]
        rules = (_ASSIGNMENT, 8), ("(AKIA[A-Z0-9]+)", 16), ("([0-9a-f]{32,})", 32)
        for kind, (pattern, min_length) in zip(RULE_KINDS, rules):
            for row, matches in _matches(pattern, text_array, texts):
                valid_matches = (
                    match for match in matches if len(match[1]) >= min_length
                )
                findings[row] += [
                    Finding(kind, *m.span(), m.start(1), None) for m in valid_matches
                ]
        for row, tokens in _matches(
            f"[{TOKEN_CHARACTERS}]{{{self.min_length},}}", text_array, texts
        ):
            findings[row] += self._random_tokens(tokens, findings[row], len(texts[row]))
        return [
            sorted(row_findings, key=lambda finding: finding.start)
            for row_findings in findings
        ]

    def _random_tokens(
        self, tokens: Iterator[re.Match], rule_findings: list[Finding], text_length: int
    ) -> list[Finding]:
        covered = bytearray(text_length)
        for finding in rule_findings:
            covered[finding.start : finding.end] = b"\1" * (finding.end - finding.start)
        return [
            Finding(MODEL_KIND, start, end, start, score)
            for token in tokens
            for start, end in self._suspects(token)
            if covered.find(0, start, end) >= 0
            and (score := self.model.score(token.string[start:end])) >= self.min_score
        ]

    def _suspects(self, token: re.Match) -> list[tuple[int, int]]:
        """Return the candidate spans to score.

        In a URL or path, these are runs of consecutive random-looking segments. Other tokens are
        scored whole, since Base64 can also contain slashes.
        """
        text, (start, end) = token.string, token.span()
        segments = list(_SEGMENT.finditer(text, start, end))
        n_plain_names = sum(
            len(s[0]) > 2 and bool(_PLAIN_NAME.fullmatch(s[0])) for s in segments
        )
        lookback_range = max(0, start - _URL_LOOKBACK_CHARACTERS), start + 2
        if "/" not in token[0] or (
            n_plain_names < 2 and not _URL_PREFIX.search(text, *lookback_range)
        ):
            return [token.span()]
        runs = [
            list(run)
            for is_suspicious, run in groupby(segments, self._is_odd)
            if is_suspicious
        ]
        return [(run[0].start(), run[-1].end()) for run in runs]

    def _is_odd(self, segment: re.Match) -> bool:
        is_identifier = _PLAIN_NAME.fullmatch(segment[0]) or self.model.is_ordinary(
            segment[0]
        )
        return not is_identifier or self.model.score(segment[0]) >= self.min_score


def find_secrets(documents: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Scan each row's full text and return its ``doc_id`` and ``secrets`` as ``Finding`` structs.

    Findings can overlap only if they are of different kinds. Null and empty texts have no
    findings. Null and duplicate ids are preserved, other columns are ignored, and empty input
    produces empty output. Findings hold offsets rather than secret values, so the result can be
    shared without exposing them.
    """
    spark = documents.sparkSession
    broadcast_scanner = spark.sparkContext.broadcast(scanner)
    find_udf = text_function(
        spark, lambda texts: broadcast_scanner.value.find(texts), _FINDINGS_SCHEMA
    )
    return documents.select("doc_id", find_udf("text").alias("secrets"))


def mask_secrets(
    documents: DataFrame, scanner: SecretScanner, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret value with ``mask``, keeping the name it is assigned to.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    ``n_chars`` is recomputed if present.
    """
    spark = documents.sparkSession
    broadcast_scanner = spark.sparkContext.broadcast(scanner)

    def mask_batch(texts: list[str]) -> list[str | None]:
        results = zip(texts, broadcast_scanner.value.find(texts))
        return [
            _mask_findings(text, findings, mask) if findings else None
            for text, findings in results
        ]

    return with_text(
        documents, coalesce(text_function(spark, mask_batch, "string")("text"), "text")
    )


def _matches(
    pattern: str, text_array: pa.Array, texts: list[str]
) -> Iterator[tuple[int, Iterator[re.Match]]]:
    """Yield the row index and regex matches for each text that matches ``pattern``.

    Most texts do not match, and Arrow's regex engine filters them out much faster than Python's.
    """
    for row in pc.indices_nonzero(
        pc.match_substring_regex(text_array, pattern)
    ).to_pylist():
        yield row, re.finditer(pattern, texts[row], re.ASCII)


def _mask_findings(text: str, findings: list[Finding], mask: str) -> str:
    unmasked_parts, cursor = [], 0
    for start, end in sorted(
        (finding.secret_start, finding.end) for finding in findings
    ):
        if start > cursor or not unmasked_parts:
            unmasked_parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return mask.join([*unmasked_parts, text[cursor:]])
