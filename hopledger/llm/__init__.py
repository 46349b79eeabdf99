"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Document operators take a DataFrame with an integer `doc_id` and a string `text` column. Operators that return their
input preserve its other columns, except that an output column overwrites an input column of the same name.
"""
