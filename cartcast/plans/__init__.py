"""End-to-end jobs over a folder of raw tables: each reads, computes and (where it
produces a dataset) writes, then returns the result as a DataFrame."""
