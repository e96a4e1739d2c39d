"""Care outside acute inpatient stays: encounters, provider attribution and medication adherence."""
