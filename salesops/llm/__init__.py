"""Operators that turn a raw text corpus into training data for language models.

Input documents have an integer `doc_id` and a `text` column. Module docstrings describe the
algorithms, and operator docstrings describe how nulls, empty texts and duplicate rows are handled.
Extra columns never affect an operator, regardless of their names, and empty input produces empty
output. Texts are always processed whole, so each one must fit in a task's memory.
"""
