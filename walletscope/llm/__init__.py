"""Preparation of text corpora for language-model training: quality and toxicity
filters, near-duplicate and repeated-passage removal, benchmark decontamination,
pseudonyms for personal data, licence detection, chat formatting and source mixing.

Every operator takes DataFrames and returns DataFrames. ``reports`` holds one
function per registered query; it reads the tables of a folder and calls the
operators.
"""
