"""Operators that turn raw documents, web pages and embeddings into training data for language models.

Text operators take a DataFrame with the columns ``doc_id`` (bigint) and ``text``. Token ids are packed into binary
values as little-endian unsigned 32-bit integers. The rest of the library does not depend on this package.
"""
