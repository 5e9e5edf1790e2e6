"""Text corpus preprocessing for language model training.

Operators take DataFrames of documents (``doc_id``, ``text``) or pages (``page_id``, ``url``,
``html``), or their text columns. ``queries`` applies each operator to the tables in a directory.
Nothing else in talkmart imports this package.

Unless documented otherwise, operators handle edge cases as follows:

* Null text is treated as empty, and a null id is treated like any other id.
* Texts are never truncated, so each text must fit in a task's memory.
* Every input row gets its own result, so duplicate rows produce duplicate results.
* Empty input produces an empty result with the usual schema.
* Extra columns never affect the result, regardless of their names. Operators that filter or rewrite
  documents pass them through unchanged; other operators drop them.
"""
