"""Corpus preprocessing for language model training: filtering, deduplication and tokenisation.

Every operator takes a DataFrame of documents with the columns ``doc_id`` and ``text``. Unless
documented otherwise:

* null text is treated as an empty string, and long text is never truncated;
* each row is a document, including duplicate rows and rows with a null ID;
* other columns are ignored, regardless of their names;
* empty input produces an empty result with the usual schema.
"""
