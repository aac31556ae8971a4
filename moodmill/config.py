"""Default settings shared by all jobs."""

from dataclasses import dataclass
from fractions import Fraction

SEED = 42

# Sentiment classes. Their order determines class ids, matrix axes and tie-breaking.
CLASSES = ("negative", "neutral", "positive")
N_CLASSES = len(CLASSES)

# Mapping from star rating to class label.
STAR_LABELS = {1: "negative", 2: "negative", 3: "neutral", 4: "positive", 5: "positive"}

TEST_FRACTION = Fraction(1, 5)

# Training rows belong to one of five folds. Test rows form an extra fold that is never trained on,
# so the final fit can hold out the test fold the same way cross-validation holds out the others.
CV_FOLDS = (0, 1, 2, 3, 4)
TEST_FOLD = 100
ALL_FOLDS = (*CV_FOLDS, TEST_FOLD)

# Unigram and bigram vocabulary.
MAX_TERMS = 5000
MIN_REVIEWS_PER_TERM = 2

# External embeddings: pre-trained word vectors and encoded reviews.
PRETRAINED_WORD_LIMIT = 500_000
PRETRAINED_DIMENSIONS = 300
ENCODED_DIMENSIONS = 32

# Truncated SVD: the most components evaluated, and the number used for gradient boosting.
SVD_MAX_COMPONENTS = 300
SVD_PROJECTION_COMPONENTS = 100

SMOTE_NEIGHBOURS = 5


@dataclass(frozen=True)
class StudySettings:
    """User-configurable settings for a study."""

    seed: int = SEED
    test_share: Fraction = TEST_FRACTION
    n_folds: int = len(CV_FOLDS)
    max_terms: int = MAX_TERMS
    min_reviews_per_term: int = MIN_REVIEWS_PER_TERM
    min_term_words: int = 1
    max_term_words: int = 2
    embedding_dimensions: int = 100
    embedding_window: int = 5
    embedding_min_count: int = 2
    embedding_passes: int = 30
    svd_components: int = SVD_MAX_COMPONENTS

    def __post_init__(self) -> None:
        # Parse 0.2 as exactly 1/5; floating-point error could make the test row count off by one.
        object.__setattr__(self, "test_share", Fraction(str(self.test_share)))
        checks = {
            "test_share must lie between 0 and 1": 0 < self.test_share < 1,
            f"n_folds must be from 2 to {TEST_FOLD}": 2 <= self.n_folds <= TEST_FOLD,
            "min_term_words exceeds max_term_words": self.min_term_words
            <= self.max_term_words,
            "seed must be from 0 to below 2**32": 0 <= self.seed < 2**32,
            "sizes and counts must be positive": min(
                (vars(self) | {"seed": 1}).values()
            )
            > 0,
        }
        if errors := [message for message, is_valid in checks.items() if not is_valid]:
            raise ValueError("; ".join(errors))

    @property
    def all_folds(self) -> tuple[int, ...]:
        return (*range(self.n_folds), TEST_FOLD)

    @property
    def term_lengths(self) -> range:
        return range(self.min_term_words, self.max_term_words + 1)
