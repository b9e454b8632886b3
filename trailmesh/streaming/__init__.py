"""Structured Streaming jobs over the live feed of GPS fixes. Each job resumes from its checkpoint."""
