"""Writers: catalog tables, in-place rewrites and CSV exports."""
