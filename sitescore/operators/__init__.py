"""DataFrame operators: spatial joins, counting, ranking and scoring,
recommendation steps, reports, sketches, nearest-rack search, components."""
