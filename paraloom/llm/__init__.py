"""Operators that turn a raw corpus into LLM training data. The rest of Paraloom does not depend on them."""
