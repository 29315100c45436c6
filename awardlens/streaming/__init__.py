"""Structured Streaming jobs: continuous ingestion of extract lines and upserts of revised facts."""
