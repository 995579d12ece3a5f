"""Preparing text corpora for language models: near-duplicates, quality, language,
benchmark leaks, token counts and ids, main-text extraction, n-gram scores, vector
search and chat formatting, each as a Spark job over whole tables."""
