"""Operators that prepare a text corpus for training language models.

Each operator requires the DataFrame columns listed in its docstring and ignores any others.
``queries`` runs them on the tables in a data directory. The rest of the library doesn't use them.
"""
