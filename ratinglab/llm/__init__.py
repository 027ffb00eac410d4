"""Operators that turn raw documents and web pages into training data for language models.

Every operator takes and returns DataFrames. Operators that classify rows or compute metrics
preserve the input columns and append their own, replacing any input column with the same name.
`jobs` runs each operator on a stored table. Nothing else in the library depends on this package.
"""
