"""End-to-end jobs that take DataFrames, write their results to an output folder and are safe to rerun."""
