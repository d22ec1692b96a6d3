"""Operators that prepare a corpus of documents for training language models.

Each takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless noted otherwise:

* it adds its output columns and keeps every input row, including duplicates and null ids;
* output columns overwrite input columns of the same name, and all others pass through;
* null text is treated as empty, text is never truncated, and empty input produces empty output.
"""
