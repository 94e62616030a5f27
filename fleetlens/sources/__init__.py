"""Raw feeds, the cleaning jobs that type them, and the store of cleaned tables."""
