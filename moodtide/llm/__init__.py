"""Operators that prepare text corpora for language-model training, one module each.

Every operator takes a DataFrame and column names, selects the columns it needs first (so other
columns can have any name) and states in its docstring what nulls, empty texts and repeated rows
give.  ``queries`` applies each operator to a folder of tables.
"""
