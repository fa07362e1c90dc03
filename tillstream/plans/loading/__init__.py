"""Jobs that ingest delivered files into tables and publish the transaction history to the topic."""
