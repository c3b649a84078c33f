"""Operators that prepare a text corpus for training language models.

The input tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic) and `embeddings` (vec_id, embedding, label). Ids are integers. Operators that add columns
overwrite existing columns of the same name and preserve all others.
"""
