"""Operators that turn a raw text corpus into training data.

Each module holds one operator and the query that applies it to a folder of
tables: language identification, exact and near deduplication, URL filtering,
HTML extraction, tokenisation, token counts, chat formatting, sequence packing,
nearest-neighbour search, spelling variants, filter audits and line
deduplication.  Nothing else in the library imports this
package.
"""
