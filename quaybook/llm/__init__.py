"""Text preprocessing for language-model training: filtering, scoring, deduplication, tokenization and archiving.

Each operator reads only the columns listed in its docstring, so other columns may have any name. Unless
documented otherwise, null text is treated as empty, every input row produces its own result (including duplicate
rows and rows with a null id), and empty input produces empty output.
"""
