"""School records: loading, validation, reporting, backup and masking of four related tables."""
