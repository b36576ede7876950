"""Jobs over the marketplace tables, written as DataFrame-to-DataFrame functions."""
