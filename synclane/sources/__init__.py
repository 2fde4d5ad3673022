"""Reading the input tables and writing batches and reports."""
