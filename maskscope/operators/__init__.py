"""DataFrame-in, DataFrame-out operators of the masked-id audit."""
