"""Report jobs and the analyses built on them."""
