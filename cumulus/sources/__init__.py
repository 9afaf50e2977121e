"""Sources and sinks: raw inputs, warehouse tables, lookups over HTTP and JDBC."""
