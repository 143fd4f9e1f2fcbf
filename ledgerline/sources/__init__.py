"""Sources and sinks: landed workbooks, stored tables and JDBC."""
