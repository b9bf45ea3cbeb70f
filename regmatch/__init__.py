"""regmatch: reconcile tabular registers at scale on Spark DataFrames.

The library ingests register extracts (a property register, the rights
held over its units, and a waste-fee roll), maps and cleans their columns,
builds composite unit references, pairs rows by key or by position within a
group, splits them into billed and unbilled sets, and writes reports.  It
also links records that share no exact key: roll entries to units by
address, street spellings to master streets by a trained model, and holder
and payer records to persons.

Subpackages:

* ``functions`` -- column expressions (token cleanup, integer parsing,
  padding, composite keys, name cleaning, tax-id checks).
* ``operators`` -- DataFrame-to-DataFrame building blocks (mapping,
  de-duplication, skew-safe group numbering, joins, counts, connected
  components, partitioning before fan-out joins).
* ``sources`` -- extract readers and writers (Parquet extracts, workbook
  files, delimited text, staging, committed output folders).
* ``plans`` -- the jobs: table preparation, the reconciliation job and the
  reports built on it, address matching, the street-match model, identity
  resolution and the billing gap after repairing roll references.
* ``streaming`` -- incremental ingestion and matching with Structured
  Streaming.
"""

__version__ = "0.1.0"
