"""Whole jobs: read the tables, run the operators, write the results."""
