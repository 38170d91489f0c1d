"""Readers: raw extracts, files in their formats, documents, manifests, API fetches and seeded synthetic tables."""
