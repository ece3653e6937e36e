"""Operators that clean, select and pack text for language-model training."""
