"""Operators that prepare text for language-model training, written for large Spark clusters."""
