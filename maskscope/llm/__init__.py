"""Preparation of text and vector corpora for training language models."""
