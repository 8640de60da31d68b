"""Generic DataFrame operators, independent of the film domain.

Each operator takes a DataFrame as its first argument, followed by columns and rules, so operators
can be chained with ``DataFrame.transform``.
"""
