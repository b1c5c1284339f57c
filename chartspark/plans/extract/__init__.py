"""Export each visit as a compact document for a retrieval system."""
