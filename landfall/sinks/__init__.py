"""Output sinks: catalog tables, upsert tables, the quarantine and the run ledger."""
