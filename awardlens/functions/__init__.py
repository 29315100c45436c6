"""Column expressions and fixed vocabularies of the completions data."""
