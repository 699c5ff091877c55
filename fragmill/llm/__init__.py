"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with a `text` column and, if it compares documents, an integer
`doc_id`. Unless documented otherwise, it returns one row per input row with its results as
additional columns. These overwrite input columns of the same name; all others pass through. Null
text is treated as empty, and an empty input produces an empty result.
"""
