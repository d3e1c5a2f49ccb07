"""End-to-end jobs that combine operators and models and write their outputs to a run folder."""
