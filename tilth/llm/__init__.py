"""Text corpus preprocessing for language model training.

Operators read documents from the `doc_id` (integer) and `text` columns. Null
text is treated as empty. Output columns overwrite input columns of the same
name. Nothing else in the library depends on this package.
"""
