"""Hyperparameters for the gradient-boosted trees."""

from dataclasses import dataclass


@dataclass(frozen=True)
class TreeSettings:
    """Tree growth and early stopping settings. The defaults are for a long, full training run.

    Each tree samples `row_share` of the rows, and each split `feature_share` of the features.
    Boosting stops after `patience` rounds without improvement on the validation set.
    """

    max_depth: int = 9
    max_leaves: int = 111
    min_leaf_rows: int = 149
    learning_rate: float = 0.005
    row_share: float = 0.7083
    feature_share: float = 0.7522
    max_rounds: int = 10_000
    patience: int = 200
    seed: int = 133

    def __post_init__(self) -> None:
        if min(self.max_rounds, self.patience, self.max_leaves) < 1:
            raise ValueError("max_rounds, patience and max_leaves must be at least 1")


# A few shallow trees with a high learning rate, for experiments that should finish in seconds.
QUICK_SETTINGS = TreeSettings(max_depth=2, learning_rate=0.5, max_rounds=8, patience=3)
