"""Pipelines that orchestrate jobs across multiple layers."""
