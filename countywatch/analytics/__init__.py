"""Analyses of air actions, water cases, counties and wages."""
