"""Predict users' star ratings of businesses with collaborative filtering on Spark."""

import sys

from pyspark import cloudpickle

from starcast.axes import ITEM, USER, Axis
from starcast.jobs import Case, compare_cases, evaluate_files, predict_files
from starcast.models.factors import FactorModel
from starcast.models.neighbors import NeighborModel
from starcast.operators.factorization import AlsSettings
from starcast.operators.matrix import RatingMatrix
from starcast.operators.similarity import NeighborRule
from starcast.operators.validation import as_ratings, usable_ratings, usable_requests
from starcast.session import build_session
from starcast.sources.workspace import Scratch

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "ITEM",
    "USER",
    "AlsSettings",
    "Axis",
    "Case",
    "FactorModel",
    "NeighborModel",
    "NeighborRule",
    "RatingMatrix",
    "Scratch",
    "as_ratings",
    "build_session",
    "compare_cases",
    "evaluate_files",
    "predict_files",
    "usable_ratings",
    "usable_requests",
]
