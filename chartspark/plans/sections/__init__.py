"""Visit document headers and sections as standalone tables."""
