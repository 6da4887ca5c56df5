"""Settings for model training, offline recommendations, tuning and real-time scoring."""

from __future__ import annotations

from dataclasses import dataclass

LIST_LENGTH = 20

# Wire format constants: the marker for a rating in a log line, the key of every relayed
# message, and the prefix before the user ID in recent-ratings cache keys.
RATING_MARKER = "PRODUCT_RATING_PREFIX:"
MESSAGE_KEY = "logProcessor"
CACHE_KEY_PREFIX = "userId:"


def _require_positive(**values: float) -> None:
    for name, value in values.items():
        if not value > 0:
            raise ValueError(f"{name} must be positive, not {value}")


@dataclass(frozen=True)
class ModelSettings:
    """Factor model training settings. ``single_precision`` halves each iteration's shuffle size."""

    rank: int = 50
    sweeps: int = 5
    reg_param: float = 0.01
    seed: int = 42
    single_precision: bool = False

    def __post_init__(self) -> None:
        _require_positive(rank=self.rank, sweeps=self.sweeps, reg_param=self.reg_param)


@dataclass(frozen=True)
class ListSettings:
    """Selection criteria for offline recommendation lists. Both thresholds are exclusive.

    With ``approximate``, the publishing jobs search only the most promising parts of the catalog.
    The number of parts is estimated from a sample, with a failure probability of ``recall_risk``.
    """

    list_length: int = LIST_LENGTH
    min_prediction: float = 0.0
    min_similarity: float = 0.6
    approximate: bool = False
    recall_risk: float = 1e-6

    def __post_init__(self) -> None:
        _require_positive(list_length=self.list_length)
        if not 0 < self.recall_risk < 1:
            raise ValueError(
                f"recall_risk must lie between 0 and 1, not {self.recall_risk}"
            )


@dataclass(frozen=True)
class TuningSettings:
    """The hyperparameter grid and the holdout split used to compare the fitted models."""

    ranks: tuple[int, ...] = (100, 200, 250)
    reg_params: tuple[float, ...] = (1.0, 0.1, 0.01, 0.001)
    sweeps: int = 5
    train_share: float = 0.8
    seed: int = 42

    def __post_init__(self) -> None:
        _require_positive(
            ranks=min(self.ranks, default=0),
            reg_params=min(self.reg_params, default=0),
            sweeps=self.sweeps,
        )
        if not 0 < self.train_share < 1:
            raise ValueError(
                f"train_share must lie between 0 and 1, not {self.train_share}"
            )


@dataclass(frozen=True)
class ScoringSettings:
    """Settings for scoring live recommendations.

    A recent rating contributes to a candidate's score if the similarity of the two products is at
    least ``min_evidence_similarity``. It counts as high if it is strictly above ``high_score``.
    """

    candidate_count: int = 20
    history_size: int = 21
    min_evidence_similarity: float = 0.4
    high_score: float = 3.0

    def __post_init__(self) -> None:
        _require_positive(
            candidate_count=self.candidate_count, history_size=self.history_size
        )
