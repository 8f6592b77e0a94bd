"""Query plans over the bronze, silver and mart layers.

Each function takes DataFrames and returns a DataFrame; a module-level
``*_SQL`` constant beside a plan states the same result in plain SQL over the
tables registered under their own names, for testing against another engine.
"""
