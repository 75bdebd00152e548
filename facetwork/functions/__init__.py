"""Column expressions shared by the jobs: cleaning, parsing, keys and rules.

Each function takes and returns ``pyspark.sql.Column`` objects so the rules
run inside whole-stage code generation, never as Python per row.
"""
