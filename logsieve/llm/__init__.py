"""Operators that prepare text for training language models.

They share these conventions:

* *Documents* are rows with an integer ``doc_id`` and a ``text``. Other columns are ignored, regardless of name.
* Null text is treated as an empty string.
* Rows with a null ``doc_id`` cannot be referenced and are dropped.
* Rows are deduplicated by ``doc_id``, keeping the row with the greatest text.
* A task needs memory for one small batch of texts or a multiple of the longest text, whichever is larger.
* Multi-step operators run eagerly and store their intermediate results as tables under ``spark.checkpoint.dir``.
"""
