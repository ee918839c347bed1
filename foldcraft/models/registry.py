"""Registry of model families, each with its default settings and hyperparameter search space."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from foldcraft.models.base import CLASSIFICATION, REGRESSION, Learner
from foldcraft.models.knn import NearestNeighbours
from foldcraft.models.linear import ElasticNet, Lasso, LeastSquares, Ridge
from foldcraft.models.logistic import Logistic
from foldcraft.models.network import NeuralNetwork
from foldcraft.models.spaces import LogUniform, SearchSpace, Uniform
from foldcraft.models.svm import SupportVectorMachine
from foldcraft.models.trees import (
    GradientBoosting,
    RandomForest,
    DecisionTree,
    TreeLearner,
)
from foldcraft.operators.folds import FOLD_COL
from foldcraft.operators.preprocessing import Preprocessor


@dataclass(frozen=True)
class ModelFamily:
    """A learner with its default settings, hyperparameter search space and supported tasks."""

    learner: Learner
    space: SearchSpace
    tasks: tuple[str, ...] = (CLASSIFICATION, REGRESSION)

    def preprocessor(
        self,
        df: DataFrame,
        exclude: Collection[str] = (),
        categories: Collection[str] = (),
        encoding: str | None = None,
        **encoder_settings,
    ) -> Preprocessor:
        """Build a preprocessor: label encoding without scaling for trees, otherwise ``auto`` encoding with scaling."""
        learner = self.learner
        is_tree = isinstance(self.learner, TreeLearner)
        return Preprocessor.for_table(
            df,
            exclude={learner.id_col, learner.label, FOLD_COL, *exclude},
            encoding=encoding or ("label" if is_tree else "auto"),
            scale=not is_tree,
            categories=categories,
            id_col=learner.id_col,
            **encoder_settings,
        )


# Default settings and search ranges of each family.
_PENALTY_RANGE = LogUniform(0.001, 10)
_LEARNING_RATE_RANGE = LogUniform(0.001, 0.3)
_NETWORK_LEARNING_RATE_RANGE = LogUniform(0.0001, 0.01)
_FOREST_SPACE = {
    "trees": range(50, 300),
    "max_depth": range(3, 20),
    "max_features": ["sqrt", "log2", "all"],
}
_BOOSTING_SPACE = {
    "rounds": range(50, 200),
    "learning_rate": _LEARNING_RATE_RANGE,
    "max_depth": range(3, 10),
    "row_share": Uniform(0.5, 1),
}

MODEL_FAMILIES: Mapping[str, ModelFamily] = {
    "linear": ModelFamily(
        LeastSquares(),
        {"fit_intercept": [True, False], "positive": [True, False]},
        (REGRESSION,),
    ),
    "ridge": ModelFamily(Ridge(), {"alpha": _PENALTY_RANGE}, (REGRESSION,)),
    "lasso": ModelFamily(Lasso(), {"alpha": _PENALTY_RANGE}, (REGRESSION,)),
    "elastic_net": ModelFamily(
        ElasticNet(),
        {"alpha": _PENALTY_RANGE, "l1_ratio": Uniform(0, 1)},
        (REGRESSION,),
    ),
    "logistic": ModelFamily(
        Logistic(),
        {"c": LogUniform(0.0001, 10), "penalty": ["l1", "l2"]},
        (CLASSIFICATION,),
    ),
    "tree": ModelFamily(
        DecisionTree(), {"max_depth": [10, 20, 30], "min_leaf": [1, 2, 4]}
    ),
    "forest": ModelFamily(RandomForest(), _FOREST_SPACE | {"min_leaf": range(1, 5)}),
    # Without bootstrapping, trees that consider every feature would be identical.
    "extra_trees": ModelFamily(
        RandomForest(bootstrap=False),
        _FOREST_SPACE | {"max_features": ["sqrt", "log2"]},
    ),
    "boosting": ModelFamily(GradientBoosting(), _BOOSTING_SPACE),
    "sampled_boosting": ModelFamily(
        GradientBoosting(), _BOOSTING_SPACE | {"feature_share": Uniform(0.5, 1)}
    ),
    "deep_boosting": ModelFamily(
        GradientBoosting(max_depth=7, min_leaf=20),
        {
            "rounds": range(50, 200),
            "learning_rate": _LEARNING_RATE_RANGE,
            "max_depth": range(3, 15),
            "min_leaf": range(5, 30),
        },
    ),
    "long_boosting": ModelFamily(
        GradientBoosting(rounds=1000, max_depth=6, balanced=True),
        {
            "rounds": range(100, 1000),
            "learning_rate": _LEARNING_RATE_RANGE,
            "max_depth": range(4, 10),
        },
    ),
    "svm": ModelFamily(
        SupportVectorMachine(),
        {
            "c": _PENALTY_RANGE,
            "gamma": LogUniform(0.0001, 1),
            "kernel": ["rbf", "linear"],
        },
    ),
    "knn": ModelFamily(
        NearestNeighbours(),
        {"k": range(3, 15), "weights": ["uniform", "distance"], "power": [1, 2]},
    ),
    "network": ModelFamily(
        NeuralNetwork(),
        {
            "hidden": [(50,), (100,), (100, 50), (50, 50)],
            "learning_rate": _NETWORK_LEARNING_RATE_RANGE,
            "l2": LogUniform(0.00001, 0.01),
            "activation": ["relu", "tanh"],
        },
    ),
    "dropout_network": ModelFamily(
        NeuralNetwork(
            hidden=(128, 64),
            dropout=0.3,
            passes=20,
            patience=None,
            learning_rate=0.002,
            batch_size=32,
        ),
        {
            "hidden": [(64,), (128,), (128, 64), (64, 32)],
            "learning_rate": _NETWORK_LEARNING_RATE_RANGE,
            "passes": range(10, 100),
            "dropout": Uniform(0, 0.5),
        },
    ),
}

# Maps estimator names from single-machine libraries to the corresponding model family.
# Names that support both tasks accept a Classifier or Regressor suffix.
MODEL_ALIASES = {
    "LinearRegression": "linear",
    "Ridge": "ridge",
    "Lasso": "lasso",
    "ElasticNet": "elastic_net",
    "LogisticRegression": "logistic",
    "DecisionTree": "tree",
    "RandomForest": "forest",
    "ExtraTrees": "extra_trees",
    "GradientBoosting": "boosting",
    "XGB": "sampled_boosting",
    "LGBM": "deep_boosting",
    "CatBoost": "long_boosting",
    "SVM": "svm",
    "KNeighbors": "knn",
    "MLP": "network",
    "PytorchSimpleNN": "dropout_network",
}
_ABBREVIATIONS = {"SVC": "SVMClassifier", "SVR": "SVMRegressor"}
_TASK_SUFFIXES = {"Classifier": CLASSIFICATION, "Regressor": REGRESSION}


def get_model_family(
    name: str, task: str | None = None, space: SearchSpace | None = None, **settings
) -> ModelFamily:
    """Return a registered family configured for one task, with optional ``settings`` and ``space`` overrides.

    ``task`` may be omitted when it can be inferred from the name or the family.
    """
    base_name, allowed_tasks = _ABBREVIATIONS.get(name, name), (
        CLASSIFICATION,
        REGRESSION,
    )
    for suffix, implied_task in _TASK_SUFFIXES.items():
        if base_name.endswith(suffix):
            base_name, allowed_tasks = base_name.removesuffix(suffix), (implied_task,)
    family = MODEL_FAMILIES.get(MODEL_ALIASES.get(base_name, base_name))
    if family is None:
        raise ValueError(
            f"Unknown model {name!r}; choose from {', '.join(MODEL_FAMILIES)}."
        )
    tasks = [
        supported
        for supported in family.tasks
        if supported in allowed_tasks and task in (None, supported)
    ]
    if len(tasks) != 1:
        raise ValueError(
            f"Name the task for {name}."
            if tasks
            else f"{name} cannot do {task or allowed_tasks[0]}."
        )
    learner = family.learner.with_settings(task=tasks[0], **settings)
    if space is None:
        space = {
            setting: choices
            for setting, choices in family.space.items()
            if setting not in settings
        }
    return replace(family, learner=learner, space=space)
