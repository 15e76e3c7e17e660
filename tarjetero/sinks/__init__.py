"""Writers for catalog tables, incrementally updated tables, delimited files and SQL databases."""
