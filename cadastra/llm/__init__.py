"""Building training data for language models from documents, pages and vectors.

Each module holds one operator with its own interface; `queries` applies them to
whole tables stored under a root folder.
"""
