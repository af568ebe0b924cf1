"""Training, persistence and inference for models fitted on the corpus or on labelled data."""
