-- Without id, whose values are free.
FROM $mart_full_rebuild
