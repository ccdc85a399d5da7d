"""Preparing text for language-model training: filtering, de-duplication, mixing, packing.

Each module holds one operator taking and returning DataFrames; ``queries``
applies them to the tables of a folder.  Nothing else in the package depends
on this subpackage.
"""
