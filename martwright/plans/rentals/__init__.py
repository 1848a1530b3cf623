"""Film rental domain: catalog, customer payments and store sales."""
