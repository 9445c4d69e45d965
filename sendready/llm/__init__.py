"""Corpus preparation for language-model training: filters, de-duplication, search, mixing, tokens.

Nothing outside this subpackage imports it.  Texts are whole at every step; a missing text
counts as an empty one.  Operators select the columns they name, so further columns of an
input table never clash with theirs.
"""
