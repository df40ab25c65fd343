"""Table-level plans: silver cleansing, the gold star schema, reports, quality
checks and the layer loads, composed from `strata.functions` and `strata.operators`."""
