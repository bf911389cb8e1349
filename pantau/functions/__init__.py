"""Column expressions shared by the jobs: rounding, bands, periods, text."""
