"""Preparation of language-model training data: filtering, de-duplication, mixing,
tokenised output, sharding and scoring of document and conversation tables."""
