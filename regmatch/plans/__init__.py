"""The jobs: preparation, reconciliation and the reports built on them."""
