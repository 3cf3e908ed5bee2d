"""DataFrame-to-DataFrame operators: reshape, join, reconcile, profile, audit."""
