"""Customer, craftsman, product and fulfilment reports built from the stored warehouse."""
