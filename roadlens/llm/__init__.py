"""Operators that turn raw documents into training data, for corpora too large for one machine."""
