"""SHAP values and summary tables for tree and sequence models.

Each explained row has its original `features`, a `phi` vector of SHAP values in the same order,
and a `base` value. `base + sum(phi)` equals the model's output for that row.
"""
