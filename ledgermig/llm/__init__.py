"""Preparation of training text at scale: sharding, tokenising, personal data,
benchmark leaks, language, web pages, copies, near copies and quality."""
