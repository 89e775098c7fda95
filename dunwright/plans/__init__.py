"""End-to-end campaign pipelines: audience selection, delivery and repeated runs."""
