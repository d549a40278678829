"""Preparation of text corpora for training language models: cleaning, de-duplication, filtering
and mixing of documents, web pages and conversations, each as a Spark job over whole tables."""
