"""Spark jobs that turn raw documents and web captures into training data for language models.

Unless documented otherwise, ``documents`` is any DataFrame with ``doc_id`` and ``text``. Null text is
treated as empty, and ids may be null or duplicated. Other columns never affect the result: filters pass them
through, and all other functions drop them.
"""
