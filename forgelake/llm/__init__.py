"""Operators that turn raw documents, pages, vectors and conversations into
training data for language models, and the jobs that run them."""
