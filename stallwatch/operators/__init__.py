"""DataFrame-to-DataFrame operators of the timeout pipeline and its reports."""
