"""Text-corpus operators: preparing documents, pages and vectors for model training.

Each module is one operator with a DataFrame-to-DataFrame interface;
``queries`` holds the thin entry points that read the tables of a folder.
Nothing outside this package imports it.
"""
