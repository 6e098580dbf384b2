"""Job options. Each class validates its values on construction, so invalid options fail before a job runs."""

from __future__ import annotations

import codecs
import re
from dataclasses import dataclass, field

# Delimiters that can end a paragraph once it reaches its minimum width.
STOP_CHARACTERS = " 。\r\n!！?？"
# Number of hash buckets used by stored models.
BUCKET_COUNT = 262_144
# A paragraph is assigned every topic whose proportion exceeds this threshold.
TOPIC_THRESHOLD = 0.1
# Site label for the corpus-wide total in per-site reports.
ALL_SITES = "(all)"
# Han segmentation modes: longest match, all matches, or the most likely segmentation.
GRANULARITIES = ("smart", "fine", "disambiguated")


def require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class SplitRule:
    """Paragraph splitting rule: per text node (no width), fixed width, or minimum width up to a stop character."""

    width: int | None
    stop_characters: str = ""

    def __post_init__(self) -> None:
        require(
            self.width is None or 1 <= self.width < 2**31,
            f"paragraph width must be at least 1: {self.width}",
        )

    @classmethod
    def parse(
        cls, split_type: str, stop_characters: str = STOP_CHARACTERS
    ) -> SplitRule:
        """Parse a split type: ``html``, a fixed width such as ``100``, or a minimum width such as ``100+``."""
        if split_type == "html":
            return cls(None)
        match = re.fullmatch(r"([0-9]+)(\+?)", split_type)
        require(
            match is not None, f"split type must be 'html', 'N' or 'N+': {split_type!r}"
        )
        width, is_min_width = match.groups()
        require(
            bool(stop_characters) or not is_min_width,
            "a minimum width needs at least one stop character",
        )
        return cls(int(width), stop_characters if is_min_width else "")


@dataclass(frozen=True)
class TextOptions:
    """Options for file decoding, paragraph splitting and tokenization."""

    split_type: str = "100+"
    stop_characters: str = STOP_CHARACTERS
    granularity: str = "smart"
    default_charset: str = "UTF-8"

    def __post_init__(self) -> None:
        SplitRule.parse(self.split_type, self.stop_characters)
        require(
            self.granularity in GRANULARITIES,
            f"granularity must be one of {GRANULARITIES}: {self.granularity!r}",
        )
        try:
            codecs.lookup(self.default_charset)
        except LookupError:
            raise ValueError(
                f"unknown default charset: {self.default_charset!r}"
            ) from None

    @property
    def split_rule(self) -> SplitRule:
        return SplitRule.parse(self.split_type, self.stop_characters)


@dataclass(frozen=True)
class FeatureOptions:
    """Options for feature hashing and term weighting.

    A term is a hash bucket, or the word itself when ``bucket_count`` is None. Its base weight is its count in
    the paragraph; ``relative`` normalizes that by paragraph length and ``use_idf`` multiplies it by the IDF.
    """

    bucket_count: int | None = BUCKET_COUNT
    relative: bool = False
    use_idf: bool = True

    def __post_init__(self) -> None:
        require(
            self.bucket_count is None or 1 <= self.bucket_count < 2**31,
            f"bucket count must be between 1 and 2^31 - 1: {self.bucket_count}",
        )

    @property
    def hashed(self) -> bool:
        return self.bucket_count is not None

    @property
    def term_type(self) -> str:
        return "bigint" if self.hashed else "string"


HASHED_TFIDF = FeatureOptions()
EXACT_TFIDF = FeatureOptions(bucket_count=None, relative=True)
WORD_TFIDF = FeatureOptions(bucket_count=None)
WORD_COUNTS = FeatureOptions(bucket_count=None, use_idf=False)


@dataclass(frozen=True)
class TrainingOptions:
    """Hyperparameters for topic model training.

    ``em`` iterates over all paragraphs until the log likelihood per unit of weight improves by less than
    ``tolerance``. ``online`` splits them into at least ``min_batches`` mini-batches of about ``batch_size`` and makes
    one update per batch, reusing batches only to reach ``min_updates``. Neither exceeds ``max_iterations`` updates.
    Within an update, each paragraph's topic weights are iterated until all change by less than ``mixture_tolerance``.
    """

    topic_count: int = 10
    optimizer: str = "em"
    max_iterations: int = 100
    paragraph_prior: float = 6.0
    word_prior: float = 1.1
    tolerance: float = 0.002
    mixture_tolerance: float = 0.05
    batch_size: int = 100_000
    min_batches: int = 8
    min_updates: int = 24
    seed: int = 0

    def __post_init__(self) -> None:
        require(
            self.optimizer in ("em", "online"),
            f"optimizer must be 'em' or 'online': {self.optimizer!r}",
        )
        require(
            self.topic_count >= 2, f"topic count must be at least 2: {self.topic_count}"
        )
        require(
            min(
                self.max_iterations, self.batch_size, self.min_batches, self.min_updates
            )
            >= 1,
            "iterations, batch size, batches and updates must be at least 1",
        )
        require(
            self.mixture_tolerance > 0,
            f"mixture tolerance must be positive: {self.mixture_tolerance}",
        )
        prior_lower_bound = 1 if self.optimizer == "em" else 0
        require(
            min(self.paragraph_prior, self.word_prior) > prior_lower_bound,
            f"the {self.optimizer} optimizer needs priors above {prior_lower_bound}",
        )

    def online_schedule(self, paragraph_count: int) -> tuple[int, int]:
        """Return ``(batch_count, update_count)``. Every batch is used, so a very large corpus gets larger batches."""
        batch_count = min(
            max(self.min_batches, paragraph_count // self.batch_size),
            self.max_iterations,
        )
        return batch_count, min(max(batch_count, self.min_updates), self.max_iterations)


# Raw counts give a paragraph far less total weight than TF-IDF does, so they need a weaker prior.
COUNT_TRAINING = TrainingOptions(paragraph_prior=1.3)
ONLINE_TRAINING = TrainingOptions(
    optimizer="online", paragraph_prior=3.0, word_prior=0.7
)


@dataclass(frozen=True)
class JobOptions:
    """Options for the end-to-end pipeline, from saved files to search results.

    ``learn_lexicon`` adds Han words discovered in the input files to the dictionary. If ``stop_share`` is set,
    words that occur in more than that fraction of paragraphs are added to the stop word list.
    """

    text: TextOptions = field(default_factory=TextOptions)
    features: FeatureOptions = HASHED_TFIDF
    training: TrainingOptions = field(default_factory=TrainingOptions)
    topic_threshold: float = TOPIC_THRESHOLD
    learn_lexicon: bool = False
    stop_share: float | None = None

    def __post_init__(self) -> None:
        require(
            0 <= self.topic_threshold < 1,
            f"topic threshold must be in [0, 1): {self.topic_threshold}",
        )
        require(
            self.stop_share is None or 0 < self.stop_share < 1,
            f"stop share must be in (0, 1): {self.stop_share}",
        )
