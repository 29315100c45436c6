"""General DataFrame operators over tables of counts: reshaping, shares, segments, joins, sampling."""
