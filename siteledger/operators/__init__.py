"""Building blocks of the jobs: filters, joins, aggregates and orderings over
the site's tables, each a DataFrame-to-DataFrame function."""
