"""Structured Streaming jobs: drain the topic, keep the clean log current, monitors."""
