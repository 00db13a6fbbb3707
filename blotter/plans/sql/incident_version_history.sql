SELECT * FROM {case_versions}
