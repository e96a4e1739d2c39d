"""Hospital readmissions: index admissions, planned admissions and readmission outcomes."""
