"""Reading and writing ledger data: declared schemas, the typed loader, feed parsers and sinks."""
