"""Operators that turn a document collection into language-model training data.

Each module holds one operator over DataFrames and the digest job built on it:
quality rules, line and document deduplication, benchmark decontamination,
personal-data spans, language identification, language-model scores, chat
formatting, packing and sharding.  Nothing else in the library imports this
subpackage.
"""
