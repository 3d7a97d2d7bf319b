"""Analyses of a directed property graph."""
