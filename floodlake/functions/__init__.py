"""Column-level functions: time parsing, recoding, unit conversion, projections."""
