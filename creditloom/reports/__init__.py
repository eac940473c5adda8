"""Reports on decisions: candidate rows with an ``approved`` flag and, if saved, a ``run_id``."""
