"""Report operators: plain functions from DataFrames to DataFrames, with no actions."""
