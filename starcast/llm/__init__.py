"""Text corpus preparation for language-model training: extraction, filtering, deduplication and mixing.

Nothing else in the library depends on this package. Its operators read columns by name (``doc_id``,
``text``, ...). Operators that add columns overwrite any with the same name and preserve the rest.
"""
