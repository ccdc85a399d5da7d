"""DataFrame-to-DataFrame operators of the sync: documents, validation,
changes, bulk payloads, stored-collection checks, audits and term tables."""
