"""Compositions of operators: a fresh build and the hourly warehouse job."""
