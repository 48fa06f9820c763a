"""Row selection, location codes, features, regression and generation operators."""
