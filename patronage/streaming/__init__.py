"""Structured Streaming jobs over the invoice line feed.

The feed has at-least-once delivery, and lines or their duplicates may arrive months late. These
jobs avoid watermarks, which would drop late data, and keep state in RocksDB or persisted tables.
A job restarted with the same output resumes where it stopped, without data loss or duplicates.
"""
