"""Sources and sinks: the versioned table store, layers, catalog tables,
landed feed files and JDBC staging tables."""
