"""Preparation of text and vector tables for training language models."""
