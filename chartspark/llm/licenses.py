"""Licence notice detection using a paragraph classifier, confirmed by template matching.

Logistic regression over word unigrams and bigrams labels each paragraph with a licence family, or
``unknown`` if it states no known licence. Individual sentences are also classified, long ones in
overlapping windows, so surrounding text cannot dilute a notice. If the paragraph or any of its
windows is classified as a licence, it is matched against the templates of all families, because
it may state several licences or merely mention the most probable one.
"""

import math
import random
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    lit,
    struct,
    transform,
)

from chartspark.llm.batches import map_texts, text_function
from chartspark.llm.license_notices import HARD_NEGATIVES, PROPRIETARY, standard_notices
from chartspark.llm.license_templates import TemplateMatcher, without_braces
from chartspark.llm.logistic import LogisticModel, fit_logistic
from chartspark.llm.tables import sample_texts
from chartspark.llm.words import Words, split_casefolded_words, rolling_hashes

UNKNOWN = "unknown"

# A newline ends a paragraph after a full sentence or before a blank line; others are line wraps.
_PARAGRAPH_END = re.compile(r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)")
_SENTENCE_END = re.compile(r"[.!?]\s+(?=\S)")
# A typical licence header: a copyright line, then any text allowed between it and the grant.
_COPYRIGHT_LINE = re.compile(
    r"(?is)(?:copyright|©|\(c\)).{0,200}all\s+rights\s+reserved\Z"
)
_REST_OF_HEADER = re.compile(
    r"(?i)(?:copyright.*\n|all\s+rights\s+reserved|\W)*+"
    r"(?:this\s+(?:file|(?:source\s+)?code|software|program|library|work)\s+(?:is\s+)?)?"
)
_HEADER_CHARACTERS = 2000
_WINDOW_WORDS = 32
_EXAMPLES_PER_FAMILY = 240
_EXAMPLE_CHARACTERS = 2000
_NOTICES_SCHEMA = (
    "array<struct<family: string, start: long, end: long, "
    "probability: double, similarity: double, confirmed: boolean>>"
)


class Notice(NamedTuple):
    """A predicted licence. The span covers the notice if confirmed, otherwise its paragraph."""

    family: str
    start: int
    end: int
    probability: float
    similarity: float
    confirmed: bool


class NgramFeatures:
    """Binary word unigram and bigram features, with a vocabulary built from the templates."""

    def __init__(self, templates: Sequence[str]) -> None:
        self._templates = words = split_casefolded_words(
            list(map(without_braces, templates))
        )
        self._vocabulary = pd.Index(np.unique(_ngrams(words.hashes, words.owners())[1]))

    def of(
        self, hashes: np.ndarray, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, feature index) pairs for the given word hashes."""
        rows, ngram_hashes = _ngrams(hashes, text_indices)
        features = self._vocabulary.get_indexer(ngram_hashes)
        vocab_size = len(self._vocabulary)
        flat_indices = np.sort((rows * vocab_size + features)[features >= 0])
        return np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], vocab_size
        )

    def matrix(self, words: Words) -> np.ndarray:
        feature_matrix = np.zeros((len(words.counts), len(self._vocabulary)), bool)
        feature_matrix[self.of(words.hashes, words.owners())] = True
        return feature_matrix

    def resemblance(self, words: Words) -> np.ndarray:
        """Return the largest fraction of any template's n-grams that each text contains."""
        template_matrix = self.matrix(self._templates).T.astype(np.float32)
        return (
            self.matrix(words) @ (template_matrix / template_matrix.sum(axis=0))
        ).max(axis=1)


@dataclass(frozen=True)
class LicenseModel:
    families: list[str]
    features: NgramFeatures
    classifier: LogisticModel
    templates: TemplateMatcher

    def scan(self, texts: list[str], min_similarity: float) -> list[list[Notice]]:
        spans_by_row = enumerate(_split_spans(text, _PARAGRAPH_END) for text in texts)
        paragraphs = [
            (row, start, texts[row][start:end])
            for row, spans in spans_by_row
            for start, end in spans
        ]
        unknown_probs, family_probs = self._classify(
            [paragraph for _, _, paragraph in paragraphs]
        )
        notices: list[list[Notice]] = [[] for _ in texts]
        for index in np.flatnonzero(unknown_probs < 0.5):
            row, offset, paragraph = paragraphs[index]
            for notice in self._notices(paragraph, family_probs[index], min_similarity):
                notices[row] += [
                    notice._replace(
                        start=offset + notice.start, end=offset + notice.end
                    )
                ]
        return list(map(_unconfirm_copyright_headers, texts, notices))

    def _classify(self, paragraphs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the min P(unknown) and max P(family) across each paragraph and its windows."""
        sentences = [
            [p[a:b] for a, b in _split_spans(p, _SENTENCE_END)] for p in paragraphs
        ]
        words = split_casefolded_words(
            [sentence for group in sentences for sentence in group]
        )
        paragraph_ids = np.repeat(np.arange(len(paragraphs)), list(map(len, sentences)))
        paragraph_ids = paragraph_ids[words.owners()]
        positions = words.positions()
        window_start_masks = (
            np.diff(paragraph_ids, prepend=-1) > 0,
            positions % _WINDOW_WORDS == 0,
            (positions == 0) | (positions % _WINDOW_WORDS == _WINDOW_WORDS // 2),
        )
        unknown_probs = np.ones(len(paragraphs))
        family_probs = np.zeros((len(paragraphs), len(self.families)))
        for is_window_start in window_start_masks:
            window_paragraph_ids = paragraph_ids[is_window_start]
            window_ids = is_window_start.cumsum() - 1
            features = self.features.of(words.hashes, window_ids)
            probs = self.classifier.probabilities(*features, len(window_paragraph_ids))
            np.minimum.at(unknown_probs, window_paragraph_ids, probs[:, 0])
            np.maximum.at(family_probs, window_paragraph_ids, probs[:, 1:])
        return unknown_probs, family_probs

    def _notices(
        self, paragraph: str, family_probs: np.ndarray, min_similarity: float
    ) -> list[Notice]:
        prob_by_family = dict(zip(self.families, family_probs.tolist()))
        matches = self.templates.compare(paragraph)
        if confirmed := [
            match for match in matches if match.similarity >= min_similarity
        ]:
            return [
                Notice(*m[:3], prob_by_family[m.family], m.similarity, True)
                for m in confirmed
            ]
        family = max(prob_by_family, key=prob_by_family.get)
        similarity = max(
            (m.similarity for m in matches if m.family == family), default=0.0
        )
        return [
            Notice(family, 0, len(paragraph), prob_by_family[family], similarity, False)
        ]


def train_license_model(
    documents: DataFrame,
    notices: Mapping[str, Sequence[str]] | None = None,
    sample_documents: int = 500,
    paragraphs_per_document: int = 3,
) -> LicenseModel:
    """Train a model on a corpus to detect the families in ``notices`` (default: the standard ones).

    Positive examples are templates augmented with word dropout and surrounding background text.
    The background text and the ``unknown`` examples come from hard negatives and from a sample of
    ``paragraphs_per_document`` paragraphs from each of at most ``sample_documents`` documents,
    excluding any that resemble a template. Long paragraphs are sampled in 2,000-character chunks.
    """
    notices = standard_notices() if notices is None else notices
    matcher = TemplateMatcher(notices)
    features = NgramFeatures([t for group in notices.values() for t in group])

    def sample_batch(_: pa.RecordBatch, texts: list[str]) -> dict:
        samples = (_sample_paragraphs(text, paragraphs_per_document) for text in texts)
        return {"text": [paragraph for sample in samples for paragraph in sample]}

    sampled_df = map_texts(
        sample_texts(documents, sample_documents), sample_batch, "text string"
    )
    paragraphs = sorted(sampled_df.toArrow()["text"].to_pylist())
    template_overlap = features.resemblance(split_casefolded_words(paragraphs))
    negatives = [
        paragraph
        for paragraph, overlap in zip(paragraphs, template_overlap)
        if overlap < 0.6
    ]
    texts, labels = zip(*_generate_examples(list(notices.values()), negatives))
    feature_matrix = features.matrix(split_casefolded_words(texts))
    classifier = fit_logistic(feature_matrix, np.array(labels), len(notices) + 1)
    return LicenseModel(list(notices), features, classifier, matcher)


def find_licenses(
    documents: DataFrame, model: LicenseModel, min_similarity: float = 0.85
) -> DataFrame:
    """Return each row's ``doc_id``, confirmed ``licenses`` sorted by name, and all ``notices``.

    ``license`` is the family of the most probable confirmed notice (the earliest on a tie), or
    ``unknown``. A notice is confirmed if a template's name matches exactly, is not negated, and the
    word-level edit similarity is at least ``min_similarity``. Unconfirmed notices are included for
    review, as is "all rights reserved" in a copyright line directly preceding a licence. Case and
    line wrapping are ignored. Null or empty texts have no notices, and long texts are not truncated.
    Null and duplicate IDs are preserved, other columns are ignored, and empty input returns no rows.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    scan_udf = text_function(
        spark,
        lambda texts: broadcast_model.value.scan(texts, min_similarity),
        _NOTICES_SCHEMA,
    )
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    sort_keys = transform(
        confirmed, lambda n: struct(n["probability"], -n["start"], n["family"])
    )
    return documents.select("doc_id", scan_udf("text").alias("notices")).select(
        "doc_id",
        coalesce(array_max(sort_keys)["family"], lit(UNKNOWN)).alias("license"),
        array_sort(array_distinct(confirmed["family"])).alias("licenses"),
        "notices",
    )


def _unconfirm_copyright_headers(text: str, notices: list[Notice]) -> list[Notice]:
    """Mark "all rights reserved" as unconfirmed when it is only the copyright header of a grant."""
    updated_notices, next_grant_start = [], math.inf
    for notice in reversed(notices):
        if notice.confirmed and notice.family != PROPRIETARY:
            next_grant_start = notice.start
        elif (
            next_grant_start - notice.end <= _HEADER_CHARACTERS
            and _REST_OF_HEADER.fullmatch(text, notice.end, next_grant_start)
            and _COPYRIGHT_LINE.search(
                text, max(0, notice.end - _HEADER_CHARACTERS), notice.end
            )
        ):
            notice = notice._replace(confirmed=False)
        updated_notices.append(notice)
    return updated_notices[::-1]


def _split_spans(text: str, delimiter: re.Pattern) -> list[tuple[int, int]]:
    return list(
        pairwise([0, *(match.end() for match in delimiter.finditer(text)), len(text)])
    )


def _ngrams(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each unigram and bigram. Bigrams never span two texts."""
    bigrams = rolling_hashes(hashes, 2)
    bigrams = np.where(text_indices[1:] == text_indices[:-1], bigrams, hashes[1:])
    return np.concatenate([text_indices, text_indices[1:]]), np.concatenate(
        [hashes, bigrams]
    )


def _sample_paragraphs(text: str, count: int) -> list[str]:
    spans = [
        (start, min(start + _EXAMPLE_CHARACTERS, end))
        for paragraph_start, end in _split_spans(text, _PARAGRAPH_END)
        for start in range(paragraph_start, end, _EXAMPLE_CHARACTERS)
    ]
    random.Random(text).shuffle(spans)
    return [text[start:end] for start, end in spans[:count]]


def _generate_examples(
    family_templates: list[Sequence[str]], negatives: list[str]
) -> Iterator[tuple[str, int]]:
    rng = random.Random(0)

    def sample_background() -> str:
        return rng.choice(
            rng.choice([negatives or HARD_NEGATIVES, HARD_NEGATIVES, [""], [""]])
        )

    yield from ((paragraph, 0) for paragraph in negatives)
    for label, templates in enumerate(family_templates, 1):
        # Templates with the same first word are variants of one phrase, so they share its weight.
        first_word_counts = Counter(template.split()[0] for template in templates)
        sampling_weights = [
            1 / first_word_counts[template.split()[0]] for template in templates
        ]
        for template in rng.choices(
            templates, sampling_weights, k=_EXAMPLES_PER_FAMILY
        ):
            words = without_braces(template).split()
            for _ in range(rng.randint(0, len(words) // 10)):
                del words[rng.randrange(len(words))]
            yield " ".join([sample_background(), *words, sample_background()]), label
    for _ in range(3 * _EXAMPLES_PER_FAMILY):
        yield " ".join(sample_background() for _ in range(3)), 0
