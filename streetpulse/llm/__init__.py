"""Operators for preparing language-model training data: near-duplicate removal, quality and
toxicity scores, token ids, decontamination, n-gram scores and secret scans."""
