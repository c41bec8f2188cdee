"""Model families, their hyperparameters, and the search grids used for tuning."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

from scoremill.schema import MODEL_FAMILIES, PARAMETER_TYPES, SEED

SETTINGS_SCHEMA = ", ".join(
    ["model_type string", *map(" ".join, PARAMETER_TYPES.items())]
)
MAX_BOOSTED_TREE_DEPTH = 12
MAX_SAMPLE_SIZE = 2_000_000

Grid = Mapping[str, Sequence]


@dataclass(frozen=True)
class Settings:
    """The configuration that, together with the training data, fully determines a model.

    Attributes:
        model_type: One of ``MODEL_FAMILIES``. The two boosting families differ only in their grids.
        n_estimators: The number of trees or boosting rounds.
        max_depth: The maximum tree depth. None means unlimited (forests only).
        learning_rate: The shrinkage factor applied to each boosting round.
        min_samples_split: The minimum number of sampled rows required to split a forest node.
        class_weight: None weights all rows equally; 'balanced' weights all classes equally. Forests
            also support 'balanced_subsample', which balances classes within each tree's sample.
        max_samples: The cap on each forest tree's sample size, which otherwise averages the number
            of training rows. It bounds task memory and forest size. Boosting uses all rows.
    """

    model_type: str
    n_estimators: int
    max_depth: int | None = None
    learning_rate: float | None = None
    min_samples_split: int | None = None
    class_weight: str | None = None
    seed: int = SEED
    max_samples: int = 100_000

    def __post_init__(self):
        validate_model_type(self.model_type)
        if self.is_forest:
            checks = {
                "max_depth": self.max_depth is None or self.max_depth >= 1,
                "learning_rate": self.learning_rate is None,
                "min_samples_split": (self.min_samples_split or 0) >= 2,
                "class_weight": self.class_weight
                in (None, "balanced", "balanced_subsample"),
                "max_samples": 1 <= self.max_samples <= MAX_SAMPLE_SIZE,
            }
        else:
            checks = {
                "max_depth": 1 <= (self.max_depth or 0) <= MAX_BOOSTED_TREE_DEPTH,
                "learning_rate": (self.learning_rate or 0) > 0,
                "min_samples_split": self.min_samples_split is None,
                "class_weight": self.class_weight in (None, "balanced"),
            }
        for name, is_valid in {
            "n_estimators": self.n_estimators >= 1,
            **checks,
        }.items():
            if not is_valid:
                raise ValueError(
                    f"{self.model_type} cannot use {name}={getattr(self, name)!r}."
                )

    @property
    def is_forest(self) -> bool:
        """Whether the model is a random forest rather than boosted trees."""
        return self.model_type == "forest"

    def as_row(self) -> tuple:
        """Return the model family and hyperparameters in ``SETTINGS_SCHEMA`` order."""
        return (self.model_type, *(getattr(self, name) for name in PARAMETER_TYPES))


def validate_model_type(model_type: str) -> None:
    """Raise ``ValueError`` if the model family is unknown."""
    if model_type not in MODEL_FAMILIES:
        raise ValueError(
            f"Unknown model family {model_type!r}; choose from {', '.join(MODEL_FAMILIES)}."
        )


# Per-family defaults for hyperparameters that a grid omits.
DEFAULTS = {
    "forest": Settings(
        "forest", 200, min_samples_split=2, class_weight="balanced_subsample"
    ),
    "boost_a": Settings("boost_a", 200, max_depth=4, learning_rate=0.1),
    "boost_b": Settings("boost_b", 200, max_depth=4, learning_rate=0.1),
}
# Untuned models for the initial comparison; boost_b uses balanced class weights.
BASELINES = DEFAULTS | {
    "boost_b": replace(DEFAULTS["boost_b"], class_weight="balanced")
}

# Hyperparameter values for the exhaustive grid search.
_ESTIMATOR_COUNTS = (100, 200, 300)
_DEPTHS = (4, 6, 8)
GRIDS = {
    "forest": {
        "n_estimators": _ESTIMATOR_COUNTS,
        "max_depth": (4, 6, None),
        "min_samples_split": (2, 5),
        "class_weight": ("balanced", "balanced_subsample"),
    },
    "boost_a": {
        "n_estimators": _ESTIMATOR_COUNTS,
        "max_depth": _DEPTHS,
        "learning_rate": (0.03, 0.05, 0.1),
    },
    "boost_b": {
        "n_estimators": _ESTIMATOR_COUNTS,
        "max_depth": _DEPTHS,
        "learning_rate": (0.01, 0.05, 0.1),
    },
}


def expand_grids(grids: Mapping[str, Grid], seed: int = SEED) -> list[Settings]:
    """Return every hyperparameter combination in the grids, ordered by model family."""
    for family, grid in grids.items():
        validate_model_type(family)
        invalid_params = [
            name for name in grid if name not in PARAMETER_TYPES or not grid[name]
        ]
        if invalid_params:
            raise ValueError(
                f"Unknown or empty in the grid of {family}: {', '.join(invalid_params)}"
            )
    if not grids:
        raise ValueError("Give a grid for at least one model family.")
    return [
        replace(DEFAULTS[family], seed=seed, **dict(zip(grids[family], values)))
        for family in sorted(grids, key=MODEL_FAMILIES.index)
        for values in product(*grids[family].values())
    ]
