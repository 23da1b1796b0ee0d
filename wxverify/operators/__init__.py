"""DataFrame -> DataFrame transforms: truth, scoring, history views and reports."""
