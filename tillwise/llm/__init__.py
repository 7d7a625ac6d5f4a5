"""Operators that turn raw text, pages, chats and embeddings into training data.

Operators scan their input more than once, so pass a materialized DataFrame: a file-backed table or
the result of `tillwise.llm.tables.stored`. Output columns overwrite input columns of the same name.
Texts, shingles and vectors are identified by 64-bit hashes.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
