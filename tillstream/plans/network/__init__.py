"""Graph analysis of clients and accounts linked by shared accounts and transfers."""
