"""Operators that prepare text, web, embedding and chat data for training language models."""
