"""Writers that publish DataFrames as catalog tables."""
