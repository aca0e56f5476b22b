"""Corpus preparation for language model training: filtering, deduplication, mixing and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Null text is treated
as empty, and extra columns are allowed under any name. ``plans`` runs each operator on a
directory of tables.
"""

from gaugeline.session import register_pickle_by_value

register_pickle_by_value(__name__)
