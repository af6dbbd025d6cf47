"""Silver, gold and report transformations over DataFrames."""
