"""DataFrame-to-DataFrame operators: normalisation, integrity, reports, audit, uploads, accounts."""
