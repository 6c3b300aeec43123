"""Operators for preparing language-model training text: scoring, filtering, deduplication,
mixing, redaction, chat formatting and tokenisation, each as a Spark job over whole tables."""
