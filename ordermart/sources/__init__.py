"""Reading and writing tables: raw Parquet inputs, typed CSV, flat Parquet output."""
