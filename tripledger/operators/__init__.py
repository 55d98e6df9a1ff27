"""DataFrame-to-DataFrame operators: filters, aggregations, conforming rows."""
