"""The reports, as lazy DataFrame-to-DataFrame functions grouped by subject."""
