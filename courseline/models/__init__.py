"""Estimation and prediction models. Fitting is distributed; only coefficients are collected."""
