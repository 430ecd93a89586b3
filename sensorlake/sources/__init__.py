"""Inputs and stored tables: landing JSON files, catalog tables, generators."""
