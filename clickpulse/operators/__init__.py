"""DataFrame-in, DataFrame-out metric and cleaning operators."""
