"""synclane: reconcile an authoritative organisation and people feed with a
CRM snapshot on Spark.

The library standardises and deduplicates source records, matches them to the
target system, decides which must be created or really changed, computes the
relationship links to add and remove, routes sensitive link changes to review
and writes import batches with data-quality and summary tables.
"""
