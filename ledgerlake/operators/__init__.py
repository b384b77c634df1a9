"""DataFrame operators: cleansing, cumulative facts, dimension history, checks, reports."""
