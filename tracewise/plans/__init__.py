"""Analyses of the trace as lazy DataFrame plans, grouped by subject."""
