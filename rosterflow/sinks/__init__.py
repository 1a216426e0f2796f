"""Writers for CSV exports, stored tables, dashboard tabs and batched exports. All overwrites are atomic."""
