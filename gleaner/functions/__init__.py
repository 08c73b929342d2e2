"""Column expressions (``records``) and the per-page HTML helpers (``html``)."""
