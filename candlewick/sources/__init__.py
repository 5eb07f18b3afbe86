"""Sources: stored tables, replayable file streams, Kafka and JDBC readers."""
