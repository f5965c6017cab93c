"""Operators that turn a raw crawl into language-model training data.

Each module holds one operator with its own general interface; ``jobs`` holds the jobs that
apply them to the ``documents``, ``pages`` and ``embeddings`` tables. Nothing else in the
library imports this subpackage.
"""
