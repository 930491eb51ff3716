"""Steps that turn a corpus of documents into training data: scoring, dedupe, scans, mixing and packing.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables of a data folder.
"""
