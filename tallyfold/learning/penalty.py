"""Regularisation settings for logistic regression."""

from typing import NamedTuple


class Penalty(NamedTuple):
    """Elastic-net regularisation strength and L1 ratio (0 for ridge, 1 for lasso).

    As in MLlib, each weight is penalised in units of its feature's standard deviation.
    """

    reg: float = 0.0
    l1_ratio: float = 0.0


NO_PENALTY = Penalty()
PENALTY_GRID = tuple(
    Penalty(reg, l1_ratio) for reg in (0.0, 0.01, 0.1) for l1_ratio in (0.0, 1.0)
)
