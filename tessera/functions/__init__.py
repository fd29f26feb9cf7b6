"""Column expressions: grid binning, text splitting and rendering, time and schema helpers."""
