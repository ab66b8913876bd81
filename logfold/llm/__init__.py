"""Preparing text for language-model training: filters, near-duplicate
removal, decontamination, sharding, packing and token files.

Each module holds one operator with its own general interface: DataFrames
in, DataFrames out. ``queries`` applies them to a folder of tables.
"""
