"""DataFrame-to-DataFrame operators of the account analytics."""
