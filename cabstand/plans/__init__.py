"""End-to-end jobs that read sources, apply the models and keep stored tables up to date."""
