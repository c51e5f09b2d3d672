"""Preparing text corpora for language-model training: filters, duplicate removal,
token encoding and packing, each as a function from DataFrame to DataFrame."""
