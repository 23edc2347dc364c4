"""Writers for layer tables: atomic replace, streaming append, compaction."""
