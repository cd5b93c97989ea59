"""Column expressions: geodesy and polygon rings, HHMM clock times, code and label normalisation."""
