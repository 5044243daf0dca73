"""Operators that turn raw pages, documents and embeddings into training data for language models.

Documents have `doc_id` and `text`; pages have `page_id`, `url` and `html`; embeddings have `vec_id`
and `embedding`. Ids are integers. Null text is treated as an empty string, and empty input produces
empty output. Extra columns are allowed: operators that add columns overwrite any with the same
name, and all other operators read only the columns they need.
"""
