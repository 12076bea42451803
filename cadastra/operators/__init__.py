"""Table-level jobs: each function takes and returns DataFrames."""
