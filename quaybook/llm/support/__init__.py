"""Shared operator utilities: running Python over text columns, file I/O from tasks, and group labelling."""
