"""Preparation of text corpora for language-model training: cleaning, deduplication, mixing
and packing of documents, each as one Spark job."""
