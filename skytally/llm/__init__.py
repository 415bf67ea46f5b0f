"""Operators that turn raw web text into training data, each on whole corpora."""
