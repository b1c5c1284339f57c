"""Visit history as full documents, looked up by medical record number (MRN) or by name."""
