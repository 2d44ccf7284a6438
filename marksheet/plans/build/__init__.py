"""Build the five related tables and publish them."""
