"""Operators that turn a raw corpus into training data for language models.

Each operator takes DataFrames and the names of the columns to use. It selects those columns before
adding its own, so extra input columns cannot cause name collisions. Ids are integers.
"""

from reeltone.session import register_pickle_by_value

register_pickle_by_value(__name__)
