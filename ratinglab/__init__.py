"""Rating prediction and analysis on Apache Spark.

The top-level API covers the typical workflow from ratings to an evaluated model. End-to-end jobs
are in `plans` and `streaming`, and their building blocks are in `operators`.
"""

from ratinglab.operators.additive import AdditiveModel, fit_effects
from ratinglab.operators.evaluation import accuracy
from ratinglab.operators.factorization import (
    FactorModel,
    FactorSettings,
    fit_factors,
    tune_factors,
)
from ratinglab.operators.own_tables import (
    Effect,
    Roles,
    TableModel,
    fit_table_model,
    hold_out,
)
from ratinglab.operators.splits import Splits, nested_splits
from ratinglab.operators.staged_fit import Stage
from ratinglab.session import build_session
from ratinglab.sources.outputs import Outputs
from ratinglab.sources.storage import scratch_scope

__version__ = "0.1.0"

__all__ = [
    "AdditiveModel",
    "Effect",
    "FactorModel",
    "FactorSettings",
    "Outputs",
    "Roles",
    "Splits",
    "Stage",
    "TableModel",
    "accuracy",
    "build_session",
    "fit_effects",
    "fit_factors",
    "fit_table_model",
    "hold_out",
    "nested_splits",
    "scratch_scope",
    "tune_factors",
]
