"""Modeling jobs that adjust the window vs. patient comparison for confounders."""
