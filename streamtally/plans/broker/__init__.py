"""Jobs and reports on Kafka topics."""
