"""Writers for committed tables and for the named output files delivered to customers."""
