"""Sources: stored tables, streams over them, the topic folder and JDBC."""
