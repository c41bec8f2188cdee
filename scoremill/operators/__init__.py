"""Generic DataFrame operators, independent of the credit domain.

Columns are passed by name, and the names must be plain SQL identifiers.
"""
