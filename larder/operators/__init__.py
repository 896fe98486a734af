"""DataFrame-level transforms: first row per key, insert-if-absent, dense ordinals and key sampling, validation, landing parse, orders, status, documents and price responses."""
