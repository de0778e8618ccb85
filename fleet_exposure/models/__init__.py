"""Poisson incident-frequency models on the panel, fitted with MLlib.

The fitting input is the panel collapsed to one row per combination of
model factors (summed exposure and incidents). For a Poisson model with a
log-exposure offset this gives the same estimates as the row-level fit,
and the collapsed table has at most one row per factor combination, so the
iterative solver's passes do not grow with the panel. Scoring and deviance
run on the panel rows, as built-in column expressions.
"""
