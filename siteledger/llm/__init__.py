"""Preparation of training text: quality, privacy, duplicates, tokens, chat.

Every operator takes DataFrames and returns a DataFrame; ``runs`` applies them
with production settings to a folder of tables.
"""
