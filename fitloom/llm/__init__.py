"""Text corpus preprocessing for language model training.

Each operator has its own module and works on any DataFrame; ``jobs`` applies them to a directory of tables.
All operators treat null text as empty, count duplicate rows as separate documents, and overwrite input columns
that share a name with an output column. Nothing else in the library imports this package.
"""
