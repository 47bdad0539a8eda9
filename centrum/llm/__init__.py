"""Preparation of training text: deduplication, filtering, privacy and packing.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies the operators with production settings to a folder of tables.
"""
