"""Distributed, seeded generators of the food-delivery entities and their enrichment columns."""
