"""Operators that prepare text, vectors and web pages for model training.

Each module holds one operator as functions from DataFrame to DataFrame;
``queries`` applies them to the tables of a data folder.  Operators read only
the columns they name and return the columns their docstrings list, so extra
columns of the input, whatever their names, never clash with results.
"""
