"""Column expressions shared by the plans, built only from native Spark functions."""
