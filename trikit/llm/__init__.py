"""Operations that turn a table of raw documents into training data for language models.

Each module holds one operator of DataFrames and the query that applies it to a folder of
tables. Texts are always read whole. A null text counts as an empty one, further columns of
the input are ignored unless a module says otherwise, and an empty table gives an empty
result with the same columns.
"""
