"""Reports on laboratory results, vital signs, medication and patients."""
