"""Declarative definitions of feature sets, named training sets and model hyperparameters."""
