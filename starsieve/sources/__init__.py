"""Read inputs and publish files and tables."""
