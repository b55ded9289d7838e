"""DataFrame-to-DataFrame operators: cleaning steps, quantiles, surrogate
keys, histograms, monthly series and sampling."""
