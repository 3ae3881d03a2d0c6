"""Text corpus preprocessing for language model training.

Each module implements one DataFrame operator; ``queries`` applies them to a directory of tables.
Documents are rows with a bigint ``doc_id`` and a string ``text``. Operators named ``with_*``
preserve every row and column, including duplicate rows and null ids, and overwrite only their own
output columns. Nothing else in the library depends on this package.
"""
