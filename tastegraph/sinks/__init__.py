"""Writers for typed tables, text layouts, the id dictionary and
SequenceFiles, and the versioned tables that merges and streams update."""
