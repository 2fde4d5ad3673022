"""Native column expressions for cleaning and comparing values."""
