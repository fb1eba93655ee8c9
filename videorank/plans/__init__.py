"""End-to-end jobs: the export and its variants (``export``) and the table-level jobs (``jobs``)."""
