"""Gradient-boosted regression trees with L1/L2 leaf regularization and learned split directions for missing values.

MLlib's ``GBTRegressor`` supports neither.
"""

__all__ = []
