"""Reusable relational building blocks: fact merges, per-key top-k, scoping."""
