"""Reference implementations of term weighting, search and topic inference, one paragraph at a time."""

import math
import struct
from collections import Counter
from functools import cache
from itertools import combinations, product

import numpy as np

Vectors = dict[str, dict]


@cache
def hash_bucket(word: str, bucket_count: int = 1 << 18) -> int:
    """Hash a word to a bucket using 32-bit Murmur3 with seed 42, treating each trailing byte as a signed block."""

    def rotate_left(value: int, bits: int) -> int:
        value %= 2**32
        return (value << bits | value >> 32 - bits) % 2**32

    data, state = word.encode(), 42
    for block in struct.unpack(f"<{len(data) // 4}i{len(data) % 4}b", data):
        state = (
            rotate_left(state ^ rotate_left(block * 0xCC9E2D51, 15) * 0x1B873593, 13)
            * 5
            + 0xE6546B64
        ) % 2**32
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return (state - 2**32 * (state >= 2**31)) % bucket_count


def hashed(
    paragraphs: dict[str, list[str]], bucket_count: int = 1 << 18
) -> dict[str, list[int]]:
    return {
        label: [hash_bucket(word, bucket_count) for word in words]
        for label, words in paragraphs.items()
    }


def tfidf(
    paragraphs: dict[str, list],
    relative: bool = False,
    frozen_at: dict[str, list] | None = None,
) -> Vectors:
    idf_corpus = paragraphs if frozen_at is None else frozen_at
    doc_freq = Counter(term for terms in idf_corpus.values() for term in set(terms))
    return {
        label: {
            term: count
            / (len(terms) if relative else 1)
            * math.log((len(idf_corpus) + 1) / (doc_freq[term] + 1))
            for term, count in Counter(terms).items()
        }
        for label, terms in paragraphs.items()
    }


def hashed_feature_rows(paragraphs: dict[str, list[str]]) -> list[tuple]:
    buckets = hashed(paragraphs)
    return [
        (label, term, buckets[label].count(term), value)
        for label, vector in tfidf(buckets).items()
        for term, value in vector.items()
    ]


def ranked_hits(vectors: Vectors, terms: list) -> list[tuple[str, float]]:
    scores = [
        (label, sum(vector.get(term, 0.0) for term in terms))
        for label, vector in vectors.items()
    ]
    return sorted(
        ((label, score) for label, score in scores if score > 0),
        key=lambda pair: (-round(pair[1], 9), pair[0]),
    )


def topics_above_threshold(
    distribution: list[float] | None, threshold: float = 0.1
) -> list[int]:
    ranked = sorted(
        ((probability, topic) for topic, probability in enumerate(distribution or [])),
        reverse=True,
    )
    return [topic for probability, topic in ranked if probability > threshold]


def digamma(x):
    shifted = np.asarray(x, dtype=float) + 40
    correction = (1 / (shifted[..., None] - np.arange(1, 41))).sum(axis=-1)
    return (
        np.log(shifted)
        - 1 / (2 * shifted)
        - 1 / (12 * shifted**2)
        + 1 / (120 * shifted**4)
        - correction
    )


def dirichlet_divergence(alpha: np.ndarray, prior: float) -> float:
    log_normalizers = (
        math.lgamma(alpha.sum())
        - sum(map(math.lgamma, alpha))
        - math.lgamma(prior * len(alpha))
    )
    return float(
        log_normalizers
        + len(alpha) * math.lgamma(prior)
        + (alpha - prior) @ (digamma(alpha) - digamma(alpha.sum()))
    )


class Lda:
    def __init__(self, weights: dict[object, list[float]], prior: float = 6.0) -> None:
        self.row_of = {term: row for row, term in enumerate(weights)}
        self.prior = prior
        self.weights = np.array(list(weights.values()))
        self.probabilities = self.weights / self.weights.sum(axis=0)
        self._log_topics = digamma(self.weights) - digamma(self.weights.sum(axis=0))

    def known(self, vector: dict) -> tuple[list[int], np.ndarray]:
        terms = [term for term in vector if term in self.row_of]
        return [self.row_of[term] for term in terms], np.array(
            [vector[term] for term in terms]
        )

    def solve(self, vector: dict) -> tuple[np.ndarray, np.ndarray]:
        """Infer a paragraph's Dirichlet parameters and the expected topic counts of each in-vocabulary term."""
        rows, values = self.known(vector)
        gamma = np.ones(self.weights.shape[1])
        while True:
            unnormalized_phi = np.exp(digamma(gamma) + self._log_topics[rows])
            expected_counts = (
                values[:, None]
                * unnormalized_phi
                / unnormalized_phi.sum(axis=1, keepdims=True)
            )
            previous_gamma = gamma
            gamma = self.prior + expected_counts.sum(axis=0)
            if np.abs(gamma - previous_gamma).max() < 1e-9:
                return gamma, expected_counts

    def parts(self, vector: dict) -> dict[object, np.ndarray]:
        """Return the topic responsibilities (phi) of each in-vocabulary term."""
        digamma_gamma = digamma(self.solve(vector)[0])
        unnormalized_phi = {
            term: np.exp(digamma_gamma + self._log_topics[self.row_of[term]])
            for term in vector
            if term in self.row_of
        }
        return {
            term: topic_weights / topic_weights.sum()
            for term, topic_weights in unnormalized_phi.items()
        }

    def shares(self, vector: dict) -> list[float]:
        gamma, _ = self.solve(vector)
        return (gamma / gamma.sum()).tolist()

    def bound(self, vector: dict) -> float:
        (rows, values), (gamma, _) = self.known(vector), self.solve(vector)
        phi_norm = np.exp(
            digamma(gamma) - digamma(gamma.sum()) + self._log_topics[rows]
        ).sum(axis=1)
        return float(values @ np.log(phi_norm)) - dirichlet_divergence(
            gamma, self.prior
        )

    def refined(
        self, vectors: Vectors, word_prior: float = 1.1
    ) -> dict[object, list[float]]:
        weights = np.full(self.weights.shape, word_prior)
        for vector in vectors.values():
            weights[self.known(vector)[0]] += self.solve(vector)[1]
        return dict(zip(self.row_of, weights.tolist()))


def perplexity_ratio(
    vectors: Vectors, probabilities: dict[object, list[float]]
) -> float:
    """Return the perplexity under each paragraph's best-fit topic mixture, relative to a unigram baseline."""
    term_totals, log_likelihood = Counter(), 0.0
    for vector in filter(None, vectors.values()):
        term_totals.update(vector)
        topics = np.array([probabilities[term] for term in vector])
        values = np.array(list(vector.values()))
        mixture = np.full(topics.shape[1], 1 / topics.shape[1])
        for _ in range(50):
            mixture *= (values / (topics @ mixture)) @ topics / values.sum()
        log_likelihood += values @ np.log(topics @ mixture)
    totals = np.array(list(term_totals.values()))
    return math.exp(
        (totals @ np.log(totals / totals.sum()) - log_likelihood) / totals.sum()
    )


def coherence_ratio(paragraphs: dict[str, list], top_terms: list[list]) -> float:
    """Return the ratio of within-topic to cross-topic mean paragraph co-occurrence for pairs of top terms."""
    postings = {term: set() for terms in top_terms for term in terms}
    for label, terms in paragraphs.items():
        for term in postings.keys() & terms:
            postings[term].add(label)

    def mean_cooccurrence(pairs) -> float:
        return np.mean([len(postings[a] & postings[b]) for a, b in pairs if a != b])

    within_topic_mean = mean_cooccurrence(
        pair for terms in top_terms for pair in combinations(terms, 2)
    )
    return within_topic_mean / mean_cooccurrence(
        pair
        for topic_pair in combinations(top_terms, 2)
        for pair in product(*topic_pair)
    )


def top_terms(probabilities: dict[object, list[float]], count: int = 10) -> list[list]:
    terms = list(probabilities)
    matrix = np.array(list(probabilities.values()))
    return [[terms[row] for row in np.argsort(-column)[:count]] for column in matrix.T]


def normalized_tfidf_matrix(
    paragraphs: dict[str, list[str]],
) -> tuple[list[str], list[str], np.ndarray]:
    """Return the labels, vocabulary and L2-normalized TF-IDF matrix, excluding all-zero rows."""
    vectors = {
        label: vector
        for label, vector in tfidf(paragraphs, relative=True).items()
        if any(vector.values())
    }
    word_to_index = {
        word: i
        for i, word in enumerate(
            sorted({word for words in paragraphs.values() for word in words})
        )
    }
    matrix = np.zeros((len(vectors), len(word_to_index)))
    for row, vector in enumerate(vectors.values()):
        matrix[row, [word_to_index[word] for word in vector]] = list(vector.values())
    return (
        list(vectors),
        list(word_to_index),
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True),
    )
