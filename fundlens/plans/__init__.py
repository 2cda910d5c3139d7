"""Pipelines and screens composed from the operators."""
