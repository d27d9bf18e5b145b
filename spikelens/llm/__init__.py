"""Preparing large text collections for language-model training.

Every operator takes and returns DataFrames; ``jobs`` applies them to a folder of tables.
"""
