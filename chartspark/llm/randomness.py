"""Classify tokens as random strings or identifiers using two character-level Markov models."""

import random
import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    regexp_extract_all,
    regexp_replace,
)

from chartspark.llm.batches import map_texts
from chartspark.llm.tables import sample_texts

TOKEN_CHARACTERS = "A-Za-z0-9+/_=-"

# The space marks a token boundary.
_ALPHABET = " " + string.ascii_letters + string.digits + "+/_=-"
_ALPHABET_INDEX_TABLE = bytes.maketrans(
    _ALPHABET.encode(), bytes(range(len(_ALPHABET)))
)
# Cap the weight of a higher-order context so that unseen words keep a reasonable probability.
_INTERPOLATION_WEIGHT = 0.6
_SAMPLES_PER_TEXT = 16

# Hexadecimal, Base32, Base36, Base62, and standard and URL-safe Base64.
_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)
# Common programming terms, to supplement corpora that contain little source code.
_CODE_WORDS = """
    abstract access account adapter add api application array async auth backup base buffer build
    cache callback check class client column config connection content context controller convert
    count create current data date debug default delete document download element encoding error
    event example exception export factory field file filter find format function get global group
    handler hash header helper host html http id image implementation index information input
    instance interface item java job json key length level library link list load local log main
    manager map max message method model module name network new node null number object offset
    option output package page parse password path placeholder process project property provider
    proxy public query queue read request resource response result retry schema script secret
    server service session set size source sql start status stream string system table test text
    thread time token type update url user util value version view window with worker write xml
    your zone
"""


@dataclass(frozen=True)
class RandomnessModel:
    """Trigram log-likelihood ratios.

    Each entry is log P(c3 | c1, c2, random string) - log P(c3 | c1, c2, identifier).
    """

    log_ratios: np.ndarray

    def score(self, token: str) -> float:
        """Return the maximum log-likelihood ratio over all substrings of the token.

        Taking the maximum prevents an ordinary prefix from lowering the score.
        """
        cumulative_scores = self._running_totals(token)
        return float(
            (cumulative_scores - np.minimum.accumulate(cumulative_scores)).max()
        )

    def is_ordinary(self, token: str) -> bool:
        """Return whether the whole token is more likely an identifier than a random string."""
        return self._running_totals(token)[-1] < 0

    def _running_totals(self, token: str) -> np.ndarray:
        indices = _to_alphabet_indices(f"  {token}")
        return np.cumsum(
            np.append(0, self.log_ratios[indices[:-2], indices[1:-1], indices[2:]])
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit second-order Markov models on all rows of ``text`` and ``is_random``, ignoring nulls.

    Only trigram counts are collected to the driver, so the alphabet size bounds memory use.
    """
    padded = concat(lit("  "), regexp_replace("text", f"[^{TOKEN_CHARACTERS}]+", "  "))
    trigram = explode(regexp_extract_all(padded, lit("(?=(..[^ ]))"), 1)).alias(
        "triple"
    )
    trigrams = samples.select(col("is_random").cast("int"), trigram).dropna()
    observed = trigrams.groupBy("is_random", "triple").count().toArrow()
    counts = np.zeros((2, *[len(_ALPHABET)] * 3))
    indices = _to_alphabet_indices("".join(observed["triple"].to_pylist())).reshape(
        -1, 3
    )
    counts[observed["is_random"].to_numpy(), *indices.T] = observed["count"].to_numpy()
    identifier_probs, random_probs = map(_transition_probabilities, counts)
    return RandomnessModel(np.log(random_probs / identifier_probs).astype(np.float32))


def bootstrap_samples(documents: DataFrame, sample_documents: int = 1000) -> DataFrame:
    """Generate synthetic labelled samples for an unlabelled corpus, without using real secrets.

    Random strings use common key encodings. Identifiers follow common naming conventions and are
    built from programming terms and the words of at most ``sample_documents`` documents, so long
    words in the corpus's languages are not classified as random.
    """
    seeds = documents.sparkSession.range(0, sample_documents, 1, 1)
    code = seeds.select(
        concat(col("id").cast("string"), lit(_CODE_WORDS)).alias("text")
    )
    texts = sample_texts(documents, sample_documents).union(code)
    return map_texts(texts, _generate_samples, "text string, is_random boolean")


def _to_alphabet_indices(text: str) -> np.ndarray:
    return np.frombuffer(text.encode().translate(_ALPHABET_INDEX_TABLE), np.uint8)


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return the smoothed probability of each character given the previous two.

    Trigram estimates are interpolated with bigram estimates and a character-class trigram model.
    The class model generalizes across languages, since identifiers rarely switch case or alternate
    between letters and digits.
    """
    classes = np.array(
        [c.islower() + 2 * c.isupper() + 3 * c.isdigit() for c in _ALPHABET]
    )
    one_hot = np.eye(4)[classes]
    class_probs = 1 + np.einsum(
        "abc,ax,by,cz->xyz", counts, one_hot, one_hot, one_hot, optimize=True
    )
    class_probs /= class_probs.sum(axis=-1, keepdims=True)
    unigrams = 1 + counts.sum(axis=(0, 1))
    uniform = 1 / one_hot.sum(axis=0)[classes]
    emission_probs = (
        _INTERPOLATION_WEIGHT * unigrams / (unigrams @ one_hot)[classes]
        + (1 - _INTERPOLATION_WEIGHT) * uniform
    )
    probs = class_probs[np.ix_(classes, classes, classes)] * emission_probs
    for ngram_counts in (counts.sum(axis=0), counts):
        discounted = (
            _INTERPOLATION_WEIGHT
            * ngram_counts
            / (ngram_counts.sum(axis=-1, keepdims=True) + len(_ALPHABET))
        )
        probs = discounted + (1 - discounted.sum(axis=-1, keepdims=True)) * probs
    return probs


def _generate_samples(_: pa.RecordBatch, texts: list[str]) -> dict:
    samples = []
    for text in texts:
        rng = random.Random(text)
        words = re.findall(r"\b[A-Za-z][a-z]{1,23}\b", text)
        for _ in range(_SAMPLES_PER_TEXT if words else 0):
            key = "".join(
                rng.choices(rng.choice(_KEY_ALPHABETS), k=rng.randint(20, 64))
            )
            samples += [_generate_identifier(rng, words), key]
    return {"text": samples, "is_random": [False, True] * (len(samples) // 2)}


def _generate_identifier(rng: random.Random, words: list[str]) -> str:
    parts = [word.lower() for word in rng.choices(words, k=rng.randint(2, 5))]
    variant_draw = rng.random()
    if variant_draw < 0.25:
        number = str(rng.randrange(10 ** rng.choice((1, 1, 2, 3, 4, 8, 14))))
        parts.insert(rng.randint(1, len(parts)), number)
    elif variant_draw < 0.3:
        parts.append("-".join(f"{rng.randrange(100):02d}" for _ in range(4)))
    elif variant_draw < 0.35:
        parts.append(rng.choice(_ALPHABET[1:]) * rng.randint(4, 16))
    camel_case = parts[0] + "".join(map(str.capitalize, parts[1:]))
    pascal_case = "".join(
        part.upper() if len(part) < 4 else part.capitalize() for part in parts
    )
    joined = rng.choice(("_", "_", "-", "/", "")).join(parts)
    return rng.choice(
        (camel_case, pascal_case, joined, joined, joined.upper(), joined.title())
    )
