"""Text preprocessing for language model training: filtering, deduplication, mixing, formatting and tokenization.

Unless an operator documents otherwise, ``docs`` is a DataFrame with an integer ``doc_id`` and a string
``text``, and edge cases are handled as follows:

* Null text is treated as an empty string. Input text is never truncated, regardless of length.
* Rows are identified by the composite key ``(doc_id, text)``, so an id may be null or duplicated. Rows with
  the same key get the same result, and deduplication operators keep one of them.
* Other columns pass through unchanged, except that an output column overwrites one of the same name.
* Empty input produces an empty result with the usual schema.
"""
