"""Operations on text corpora for training language models.

Each module holds one operation over a table of documents (or web pages); each
works on any DataFrame with an id and a text column.  ``queries`` applies them
to the tables in a folder.
"""
