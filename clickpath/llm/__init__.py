"""Operators that prepare text and embeddings for model training.

Each module holds one operator with its own interface; ``queries`` applies them
to the tables of a folder, and ``corpus_pipeline`` chains five of them.
"""
