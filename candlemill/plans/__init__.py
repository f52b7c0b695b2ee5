"""Batch jobs: each reads its inputs, applies transforms and commits to a store."""
