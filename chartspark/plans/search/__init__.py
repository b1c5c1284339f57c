"""Full-text search over visit documents."""
