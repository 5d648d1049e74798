"""Preparation of text corpora for training language models: cleaning, privacy,
near-copies, quality signals and mixing, each as a distributed Spark job."""
