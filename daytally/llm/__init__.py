"""Operators that turn crawled text into training data for language models.

Nothing else in the library imports this package. Unless documented otherwise, operators take
documents as a DataFrame with an integer ``doc_id`` and a ``text`` column, and process each text
without truncation. An added column overwrites any input column of the same name.
"""

from daytally.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
